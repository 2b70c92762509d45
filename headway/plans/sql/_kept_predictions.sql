-- (fragment) Kept bronze rows reduced to one row per prediction.
WITH kept AS (
    SELECT *, try_cast(expected_arrival AS TIMESTAMPTZ) AS expected_ts
    FROM bronze_arrivals
    WHERE vehicle_id <> '000' AND event_type = 'arrival'
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY line_id, vehicle_id, naptan_id, event_ts
        ORDER BY ingested_at NULLS LAST, time_to_station NULLS LAST, id NULLS LAST,
                 expected_arrival NULLS LAST
    ) AS rn
    FROM kept
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
