-- Pass, warn or error for every data test on staging and predictions.
WITH s AS ({stage_arrivals}), p AS ({earliest_predictions}),
nn AS ({check_not_null}),
counts AS (
    SELECT 'not_null:' || model || '.' || column_name AS check_name, n_failures FROM nn
    UNION ALL
    SELECT 'unique:staging.row_fingerprint', count(*) FROM (
        SELECT row_fingerprint FROM s WHERE row_fingerprint IS NOT NULL
        GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'unique:predictions.prediction_key', count(*) FROM (
        SELECT prediction_key FROM p WHERE prediction_key IS NOT NULL
        GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'accepted_values:staging.event_type', count(DISTINCT event_type)
    FROM s WHERE event_type IS NOT NULL AND event_type <> 'arrival'
    UNION ALL
    SELECT 'relationships:staging.line_id', count(*)
    FROM s WHERE line_id IS NOT NULL AND line_id NOT IN (SELECT line_id FROM line_catalog)
    UNION ALL
    SELECT 'expected_arrival_matches', count(*)
    FROM s WHERE expected_arrival IS NOT NULL AND event_ts IS NOT NULL AND time_to_station IS NOT NULL
      AND abs(epoch_us(expected_arrival) // 1000000
              - (epoch_us(event_ts) // 1000000 + time_to_station)) > 1
)
SELECT check_name, n_failures::BIGINT AS n_failures,
       CASE WHEN n_failures = 0 THEN 'pass'
            WHEN check_name = 'unique:staging.row_fingerprint' AND n_failures <= 100 THEN 'warn'
            ELSE 'error' END AS status
FROM counts
UNION ALL
SELECT 'freshness:raw_loads', 0::BIGINT, status FROM ({check_freshness}) f
