-- The earliest disruption row of each distinct content, by ingest then event time.
WITH d AS ({normalize_disruption_payloads}),
r AS (
    SELECT *, row_number() OVER (
        PARTITION BY schema_version, event_type, line_id, category, category_description,
                     description, affected_routes, affected_stops, closure_text
        ORDER BY ingested_at, event_ts) AS rn
    FROM d
)
SELECT schema_version, event_type, event_ts, ingested_at, line_id, category, category_description,
       description, affected_routes, affected_stops, closure_text
FROM r WHERE rn = 1
