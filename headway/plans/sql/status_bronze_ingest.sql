-- Accepted line-status messages parsed with their declared schema, plus ingest date and hour.
WITH m AS (
    SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                THEN decode(value) END AS j
    FROM feed_messages
    WHERE topic = 'transit.line-status'
),
f AS (
    SELECT
        CASE WHEN json_type(j, '$.schema_version') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract(j, '$.schema_version') AS INTEGER) END AS schema_version,
        json_extract_string(j, '$.event_type') AS event_type,
        try_cast(json_extract_string(j, '$.event_ts') AS TIMESTAMPTZ) AS event_ts,
        try_cast(json_extract_string(j, '$.ingested_at') AS TIMESTAMPTZ) AS ingested_at,
        json_extract_string(j, '$.line_id') AS line_id,
        CASE WHEN json_type(j, '$.status_severity') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract(j, '$.status_severity') AS INTEGER) END AS status_severity,
        json_extract_string(j, '$.status_severity_description') AS status_severity_description,
        json_extract_string(j, '$.valid_from') AS valid_from,
        json_extract_string(j, '$.valid_to') AS valid_to,
        json_extract_string(j, '$.reason') AS reason
    FROM m
)
SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS "date",
       CAST(hour(timezone('UTC', ingested_at)) AS INTEGER) AS "hour"
FROM f
WHERE event_type IS NOT NULL AND event_ts IS NOT NULL
