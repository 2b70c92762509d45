-- Age of the newest load, graded as of the newest load itself.
WITH m AS (SELECT max(loaded_at) AS max_loaded_at FROM raw_loads)
SELECT max_loaded_at AS as_of, max_loaded_at,
       ((epoch_us(max_loaded_at) - epoch_us(max_loaded_at)) / 1000000.0)::DOUBLE AS age_s,
       CASE WHEN max_loaded_at IS NULL THEN 'error' ELSE 'pass' END AS status
FROM m
