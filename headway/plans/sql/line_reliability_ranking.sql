-- Lines ranked by completed share over all arrivals, with drift statistics.
WITH m AS (
    SELECT line_id,
           count(*)::BIGINT AS n_total,
           count(*) FILTER (WHERE completed)::BIGINT AS n_completed,
           (100.0 * count(*) FILTER (WHERE completed) / count(*))::DOUBLE AS completed_pct,
           avg(CASE WHEN completed THEN delay_s END)::DOUBLE AS avg_delay_s,
           quantile_cont(CASE WHEN completed THEN delay_s END, 0.5)::DOUBLE AS p50_delay_s,
           quantile_cont(CASE WHEN completed THEN delay_s END, 0.99)::DOUBLE AS p99_delay_s
    FROM ({silver_arrivals_batch}) a
    GROUP BY line_id
)
SELECT rank() OVER (ORDER BY completed_pct DESC NULLS LAST, line_id ASC NULLS FIRST)::INTEGER AS rank, *
FROM m
