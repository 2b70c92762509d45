-- Non-null fingerprints and prediction keys that occur more than once.
WITH s AS ({stage_arrivals}), p AS ({earliest_predictions})
SELECT 'staging' AS model, 'row_fingerprint' AS column_name, row_fingerprint AS value,
       count(*)::BIGINT AS n_rows
FROM s WHERE row_fingerprint IS NOT NULL GROUP BY row_fingerprint HAVING count(*) > 1
UNION ALL
SELECT 'predictions', 'prediction_key', prediction_key, count(*)::BIGINT
FROM p WHERE prediction_key IS NOT NULL GROUP BY prediction_key HAVING count(*) > 1
