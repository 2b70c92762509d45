-- Null counts of the tested staging columns and of the prediction key.
WITH s AS ({stage_arrivals}), p AS ({earliest_predictions})
SELECT 'staging' AS model, c AS column_name, n::BIGINT AS n_failures FROM (
    SELECT 'row_fingerprint' AS c, count(*) FILTER (WHERE row_fingerprint IS NULL) AS n FROM s
    UNION ALL SELECT 'line_id', count(*) FILTER (WHERE line_id IS NULL) FROM s
    UNION ALL SELECT 'vehicle_id', count(*) FILTER (WHERE vehicle_id IS NULL) FROM s
    UNION ALL SELECT 'naptan_id', count(*) FILTER (WHERE naptan_id IS NULL) FROM s
    UNION ALL SELECT 'event_ts', count(*) FILTER (WHERE event_ts IS NULL) FROM s
    UNION ALL SELECT 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL) FROM s
    UNION ALL SELECT 'expected_arrival', count(*) FILTER (WHERE expected_arrival IS NULL) FROM s
    UNION ALL SELECT 'time_to_station', count(*) FILTER (WHERE time_to_station IS NULL) FROM s
)
UNION ALL
SELECT 'predictions', 'prediction_key', count(*) FILTER (WHERE prediction_key IS NULL)::BIGINT FROM p
