-- Reliability by line and UTC day of the last prediction.
SELECT line_id, CAST(timezone('UTC', last_event_seen) AS DATE) AS day,
       count(*)::BIGINT AS n_total,
       count(*) FILTER (WHERE completed)::BIGINT AS n_completed,
       (100.0 * count(*) FILTER (WHERE completed) / count(*))::DOUBLE AS completed_pct,
       avg(CASE WHEN completed THEN delay_s END)::DOUBLE AS avg_delay_s,
       quantile_cont(CASE WHEN completed THEN delay_s END, 0.5)::DOUBLE AS p50_delay_s,
       quantile_cont(CASE WHEN completed THEN delay_s END, 0.99)::DOUBLE AS p99_delay_s
FROM ({silver_arrivals_batch}) a
GROUP BY 1, 2
