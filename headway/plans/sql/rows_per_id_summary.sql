-- Rows per source id (null id is one group), summarised over ids.
WITH c AS (SELECT id, count(*) AS rows FROM bronze_arrivals GROUP BY id)
SELECT count(rows)::BIGINT AS n, min(rows)::DOUBLE AS min_v, avg(rows)::DOUBLE AS avg_v,
       quantile_cont(rows, 0.5)::DOUBLE AS p50_v, quantile_cont(rows, 0.99)::DOUBLE AS p99_v,
       max(rows)::DOUBLE AS max_v
FROM c
