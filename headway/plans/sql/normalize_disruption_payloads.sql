-- Disruption records with a category; the line comes from the request.
WITH e AS (
    SELECT response_id, line_id AS request_line_id, fetched_at,
           unnest(json_extract(body, '$[*]')) AS r
    FROM api_responses
    WHERE feed = 'disruptions'
)
SELECT 1::INTEGER AS schema_version, 'disruption' AS event_type,
       coalesce(try_cast(nullif(json_extract_string(r, '$.lastUpdate'), '') AS TIMESTAMPTZ),
                fetched_at) AS event_ts,
       fetched_at AS ingested_at,
       request_line_id AS line_id,
       json_extract_string(r, '$.category') AS category,
       json_extract_string(r, '$.categoryDescription') AS category_description,
       json_extract_string(r, '$.description') AS description,
       CASE WHEN json_type(r, '$.affectedRoutes') NOT IN ('NULL')
            THEN json_extract(r, '$.affectedRoutes')::VARCHAR END AS affected_routes,
       CASE WHEN json_type(r, '$.affectedStops') NOT IN ('NULL')
            THEN json_extract(r, '$.affectedStops')::VARCHAR END AS affected_stops,
       json_extract_string(r, '$.closureText') AS closure_text
FROM e
WHERE json_type(r) = 'OBJECT' AND list_contains(json_keys(r), 'category')
