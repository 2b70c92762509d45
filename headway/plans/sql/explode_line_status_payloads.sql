-- One row per status entry of each line element, with its first validity period.
WITH e AS (
    SELECT response_id, fetched_at, unnest(json_extract(body, '$[*]')) AS r
    FROM api_responses
    WHERE feed = 'line_status'
),
lines AS (
    SELECT * FROM e
    WHERE json_type(r) = 'OBJECT' AND list_has_all(json_keys(r), ['id', 'lineStatuses'])
),
entries AS (
    SELECT fetched_at, json_extract_string(r, '$.id') AS line_id,
           unnest(json_extract(r, '$.lineStatuses[*]')) AS s
    FROM lines
)
SELECT 1::INTEGER AS schema_version, 'line_status' AS event_type,
       fetched_at AS event_ts, fetched_at AS ingested_at, line_id,
       try_cast(json_extract_string(s, '$.statusSeverity') AS INTEGER) AS status_severity,
       json_extract_string(s, '$.statusSeverityDescription') AS status_severity_description,
       json_extract_string(s, '$.validityPeriods[0].validFrom') AS valid_from,
       json_extract_string(s, '$.validityPeriods[0].validTo') AS valid_to,
       json_extract_string(s, '$.reason') AS reason
FROM entries
WHERE json_type(s) = 'OBJECT' AND list_contains(json_keys(s), 'statusSeverity')
