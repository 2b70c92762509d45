-- Accepted disruption messages; affected routes and stops stay as JSON text.
WITH m AS (
    SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                THEN decode(value) END AS j
    FROM feed_messages
    WHERE topic = 'transit.disruptions'
),
f AS (
    SELECT
        CASE WHEN json_type(j, '$.schema_version') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract(j, '$.schema_version') AS INTEGER) END AS schema_version,
        json_extract_string(j, '$.event_type') AS event_type,
        try_cast(json_extract_string(j, '$.event_ts') AS TIMESTAMPTZ) AS event_ts,
        try_cast(json_extract_string(j, '$.ingested_at') AS TIMESTAMPTZ) AS ingested_at,
        json_extract_string(j, '$.line_id') AS line_id,
        json_extract_string(j, '$.category') AS category,
        json_extract_string(j, '$.category_description') AS category_description,
        json_extract_string(j, '$.description') AS description,
        json_extract_string(j, '$.affected_routes') AS affected_routes,
        json_extract_string(j, '$.affected_stops') AS affected_stops,
        json_extract_string(j, '$.closure_text') AS closure_text
    FROM m
)
SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS "date",
       CAST(hour(timezone('UTC', ingested_at)) AS INTEGER) AS "hour"
FROM f
WHERE event_type IS NOT NULL AND event_ts IS NOT NULL
