-- Drift summary over completed arrivals, outliers above an hour, completed share.
WITH a AS ({silver_arrivals_batch}),
c AS (SELECT delay_s FROM a WHERE completed AND delay_s IS NOT NULL)
SELECT (SELECT count(*) FROM c)::BIGINT AS n,
       (SELECT min(delay_s) FROM c)::BIGINT AS min_delay_s,
       (SELECT avg(delay_s) FROM c)::DOUBLE AS avg_delay_s,
       (SELECT quantile_cont(delay_s, 0.5) FROM c)::DOUBLE AS p50_delay_s,
       (SELECT quantile_cont(delay_s, 0.99) FROM c)::DOUBLE AS p99_delay_s,
       (SELECT max(delay_s) FROM c)::BIGINT AS max_delay_s,
       (SELECT count(*) FROM c WHERE delay_s > 3600)::BIGINT AS n_over_hour,
       (SELECT CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE completed) / count(*) END
        FROM a)::DOUBLE AS completed_pct
