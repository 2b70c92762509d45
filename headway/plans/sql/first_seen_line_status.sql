-- The earliest-ingested line-status row of each distinct content.
WITH s AS ({explode_line_status_payloads}),
r AS (
    SELECT *, row_number() OVER (
        PARTITION BY schema_version, event_type, line_id, status_severity,
                     status_severity_description, valid_from, valid_to, reason
        ORDER BY ingested_at, event_ts) AS rn
    FROM s
)
SELECT schema_version, event_type, event_ts, ingested_at, line_id, status_severity,
       status_severity_description, valid_from, valid_to, reason
FROM r WHERE rn = 1
