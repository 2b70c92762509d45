-- The first 20 rows of the most frequent source id, in ingest order.
WITH top AS (
    SELECT id FROM bronze_arrivals GROUP BY id ORDER BY count(*) DESC, id ASC NULLS FIRST LIMIT 1
),
r AS (
    SELECT b.*, row_number() OVER (ORDER BY
        ingested_at NULLS LAST, event_ts NULLS LAST, time_to_station NULLS LAST, platform_name NULLS LAST,
        schema_version NULLS LAST, event_type NULLS LAST, line_id NULLS LAST, b.id NULLS LAST,
        vehicle_id NULLS LAST, naptan_id NULLS LAST, station_name NULLS LAST, line_name NULLS LAST,
        current_location NULLS LAST, towards NULLS LAST, expected_arrival NULLS LAST,
        time_to_live NULLS LAST, mode_name NULLS LAST, direction NULLS LAST, destination_name NULLS LAST,
        destination_naptan_id NULLS LAST) AS seq
    FROM bronze_arrivals b
    WHERE b.id IS NOT DISTINCT FROM (SELECT id FROM top)
)
SELECT seq::INTEGER AS seq, schema_version, event_type, event_ts, ingested_at, line_id, time_to_station, id,
       vehicle_id, naptan_id, station_name, line_name, platform_name, current_location, towards,
       expected_arrival, time_to_live, mode_name, direction, destination_name, destination_naptan_id
FROM r WHERE seq <= 20
