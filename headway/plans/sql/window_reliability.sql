-- Reliability per line and station in 5-minute epoch-aligned windows.
WITH a AS (
    SELECT *, make_timestamptz((epoch_us(last_event_seen) // 300000000) * 300000000) AS window_start
    FROM ({silver_arrivals_batch}) s
)
SELECT window_start,
       window_start + INTERVAL 5 MINUTE AS window_end,
       line_id, naptan_id,
       count(*)::BIGINT AS n_total,
       count(*) FILTER (WHERE completed)::BIGINT AS n_completed,
       count(*) FILTER (WHERE NOT completed)::BIGINT AS n_incomplete,
       avg(CASE WHEN completed THEN delay_s END) AS avg_delay_s,
       min(CASE WHEN completed THEN delay_s END) AS min_delay_s,
       max(CASE WHEN completed THEN delay_s END) AS max_delay_s,
       quantile_cont(CASE WHEN completed THEN delay_s END, 0.5) AS p50_delay_s,
       quantile_cont(CASE WHEN completed THEN delay_s END, 0.99) AS p99_delay_s
FROM a
GROUP BY window_start, line_id, naptan_id
