-- Ingest times grouped into runs separated by more than ten minutes.
WITH t AS (
    SELECT ingested_at,
           CASE WHEN lag(ingested_at) OVER (ORDER BY ingested_at) IS NULL
                  OR epoch_us(ingested_at) - epoch_us(lag(ingested_at) OVER (ORDER BY ingested_at)) > 600000000
                THEN 1 ELSE 0 END AS starts
    FROM bronze_arrivals WHERE ingested_at IS NOT NULL
),
r AS (SELECT *, sum(starts) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rid FROM t)
SELECT min(ingested_at) AS run_start, max(ingested_at) AS run_end, count(*)::BIGINT AS n_rows
FROM r GROUP BY rid
