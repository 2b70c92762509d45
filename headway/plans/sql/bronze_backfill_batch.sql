-- Accepted arrival messages parsed with the declared schema, plus ingest date and hour.
WITH m AS (
    SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                THEN decode(value) END AS j
    FROM feed_messages
    WHERE topic = 'transit.arrivals'
),
f AS (
    SELECT
        CASE WHEN json_type(j, '$.schema_version') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract(j, '$.schema_version') AS INTEGER) END AS schema_version,
        json_extract_string(j, '$.event_type') AS event_type,
        try_cast(json_extract_string(j, '$.event_ts') AS TIMESTAMPTZ) AS event_ts,
        try_cast(json_extract_string(j, '$.ingested_at') AS TIMESTAMPTZ) AS ingested_at,
        json_extract_string(j, '$.line_id') AS line_id,
        CASE WHEN json_type(j, '$.time_to_station') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract(j, '$.time_to_station') AS INTEGER) END AS time_to_station,
        json_extract_string(j, '$.id') AS id,
        json_extract_string(j, '$.vehicle_id') AS vehicle_id,
        json_extract_string(j, '$.naptan_id') AS naptan_id,
        json_extract_string(j, '$.station_name') AS station_name,
        json_extract_string(j, '$.line_name') AS line_name,
        json_extract_string(j, '$.platform_name') AS platform_name,
        json_extract_string(j, '$.current_location') AS current_location,
        json_extract_string(j, '$.towards') AS towards,
        json_extract_string(j, '$.expected_arrival') AS expected_arrival,
        json_extract_string(j, '$.time_to_live') AS time_to_live,
        json_extract_string(j, '$.mode_name') AS mode_name,
        json_extract_string(j, '$.direction') AS direction,
        json_extract_string(j, '$.destination_name') AS destination_name,
        json_extract_string(j, '$.destination_naptan_id') AS destination_naptan_id
    FROM m
)
SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS "date",
       CAST(hour(timezone('UTC', ingested_at)) AS INTEGER) AS "hour"
FROM f
WHERE event_type IS NOT NULL AND event_ts IS NOT NULL
