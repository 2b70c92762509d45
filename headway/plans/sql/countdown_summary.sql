-- Summary of lowest countdowns and the share of keys within a minute.
WITH l AS ({lowest_countdown})
SELECT count(lowest_tts)::BIGINT AS n, min(lowest_tts)::DOUBLE AS min_v, avg(lowest_tts)::DOUBLE AS avg_v,
       quantile_cont(lowest_tts, 0.5)::DOUBLE AS p50_v, quantile_cont(lowest_tts, 0.99)::DOUBLE AS p99_v,
       max(lowest_tts)::DOUBLE AS max_v,
       (CASE WHEN count(*) > 0
             THEN 100.0 * count(*) FILTER (WHERE lowest_tts <= 60) / count(*) END)::DOUBLE AS pct_within_60
FROM l
