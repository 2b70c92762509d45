-- Arrivals in the hour before and after each change of a line's polled severity.
WITH p AS ({line_status_periods}),
c AS (
    SELECT line_id, period_start AS change_at,
           lag(status_severity) OVER (PARTITION BY line_id ORDER BY period_start) AS from_severity,
           status_severity AS to_severity
    FROM p
),
changes AS (SELECT * FROM c WHERE from_severity IS NOT NULL),
a AS ({silver_arrivals_batch}),
near AS (
    SELECT ch.line_id, ch.change_at,
           CASE WHEN a.last_event_seen < ch.change_at THEN 'before' ELSE 'after' END AS side,
           a.completed, a.delay_s
    FROM changes ch JOIN a
      ON a.line_id = ch.line_id
     AND a.last_event_seen >= ch.change_at - INTERVAL 1 HOUR
     AND a.last_event_seen < ch.change_at + INTERVAL 1 HOUR
),
s AS (
    SELECT line_id, change_at, side, count(*) AS n, count(*) FILTER (WHERE completed) AS c,
           quantile_cont(CASE WHEN completed THEN delay_s END, 0.5) AS p50
    FROM near GROUP BY 1, 2, 3
)
SELECT ch.line_id, ch.change_at, ch.from_severity, ch.to_severity,
       coalesce(b.n, 0)::BIGINT AS n_before,
       (CASE WHEN coalesce(b.n, 0) > 0 THEN 100.0 * b.c / b.n END)::DOUBLE AS completed_pct_before,
       b.p50::DOUBLE AS p50_delay_s_before,
       coalesce(f.n, 0)::BIGINT AS n_after,
       (CASE WHEN coalesce(f.n, 0) > 0 THEN 100.0 * f.c / f.n END)::DOUBLE AS completed_pct_after,
       f.p50::DOUBLE AS p50_delay_s_after
FROM changes ch
LEFT JOIN s b ON b.line_id = ch.line_id AND b.change_at = ch.change_at AND b.side = 'before'
LEFT JOIN s f ON f.line_id = ch.line_id AND f.change_at = ch.change_at AND f.side = 'after'
