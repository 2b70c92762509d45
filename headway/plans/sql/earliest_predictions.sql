-- One staged row per prediction, the earliest ingested copy, with its prediction key.
WITH s AS ({stage_arrivals}),
r AS (
    SELECT *, row_number() OVER (
        PARTITION BY line_id, vehicle_id, naptan_id, event_ts
        ORDER BY ingested_at NULLS LAST, time_to_station NULLS LAST, prediction_id NULLS LAST,
                 schema_version NULLS LAST, event_type NULLS LAST, station_name NULLS LAST,
                 line_name NULLS LAST, platform_name NULLS LAST, current_location NULLS LAST,
                 towards NULLS LAST, expected_arrival NULLS LAST, time_to_live NULLS LAST,
                 mode_name NULLS LAST, direction NULLS LAST, destination_name NULLS LAST,
                 destination_naptan_id NULLS LAST, loaded_at NULLS LAST, row_fingerprint NULLS LAST
    ) AS rn
    FROM s
    WHERE vehicle_id IS NOT NULL AND vehicle_id <> '000'
)
SELECT CASE WHEN line_id IS NOT NULL AND vehicle_id IS NOT NULL AND naptan_id IS NOT NULL
             AND event_ts IS NOT NULL
            THEN md5(line_id || '|' || vehicle_id || '|' || naptan_id || '|'
                     || strftime(timezone('UTC', event_ts), '%Y-%m-%d %H:%M:%S.%f') || '000') END AS prediction_key,
       * EXCLUDE (rn)
FROM r WHERE rn = 1
