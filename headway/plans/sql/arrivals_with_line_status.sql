-- Each arrival with the line's latest status at or before it was last seen.
WITH a AS ({silver_arrivals_batch}),
s AS ({explode_line_status_payloads}),
top AS (
    SELECT line_id, ingested_at AS status_ts, status_severity, status_severity_description
    FROM (SELECT *, row_number() OVER (PARTITION BY line_id, ingested_at
                                       ORDER BY status_severity DESC NULLS LAST,
                                                status_severity_description NULLS LAST) AS rn
          FROM s) WHERE rn = 1
)
SELECT a.line_id, a.vehicle_id, a.naptan_id, a.session_start, a.completed, a.delay_s,
       t.status_severity, t.status_severity_description, t.status_ts
FROM a ASOF LEFT JOIN top t ON a.line_id = t.line_id AND a.last_event_seen >= t.status_ts
