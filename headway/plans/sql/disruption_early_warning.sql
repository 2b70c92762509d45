-- Per line, declared disrupted after good service: how many had an alarm in the hour before, and alarms without one.
WITH line_windows AS (
    SELECT line_id, window_start, 100.0 * sum(n_completed) / sum(n_total) < 50 AS low
    FROM ({window_reliability}) GROUP BY line_id, window_start
),
alarms AS (
    SELECT line_id, window_start + INTERVAL 17 MINUTE AS raised_at
    FROM line_windows a
    WHERE low AND NOT EXISTS (SELECT 1 FROM line_windows b WHERE b.low AND b.line_id = a.line_id
                                AND b.window_start = a.window_start - INTERVAL 5 MINUTE)
),
declarations AS (
    SELECT line_id, period_start AS declared_at
    FROM (SELECT *, lag(status_severity) OVER (PARTITION BY line_id ORDER BY period_start) AS before
          FROM ({line_status_periods}))
    WHERE status_severity <> 10 AND before = 10
),
pairs AS (
    SELECT line_id, declared_at, raised_at FROM declarations JOIN alarms USING (line_id)
    WHERE raised_at < declared_at AND declared_at <= raised_at + INTERVAL 1 HOUR
),
warned AS (SELECT line_id, declared_at, min(raised_at) AS first_raised FROM pairs GROUP BY ALL),
d AS (
    SELECT line_id, count(*) AS n_declarations, count(first_raised) AS n_warned,
           quantile_cont((epoch_us(declared_at) - epoch_us(first_raised)) / 1e6, 0.5) AS p50_lead_s
    FROM declarations LEFT JOIN warned USING (line_id, declared_at) GROUP BY line_id
),
a AS (
    SELECT line_id, count(*) AS n_alarms, count(*) FILTER (WHERE h.raised_at IS NULL) AS n_false_alarms
    FROM alarms LEFT JOIN (SELECT DISTINCT line_id, raised_at FROM pairs) h USING (line_id, raised_at) GROUP BY line_id
)
SELECT line_id, coalesce(n_declarations, 0)::BIGINT AS n_declarations, coalesce(n_warned, 0)::BIGINT AS n_warned,
       p50_lead_s, coalesce(n_alarms, 0)::BIGINT AS n_alarms, coalesce(n_false_alarms, 0)::BIGINT AS n_false_alarms
FROM d FULL JOIN a USING (line_id)
WHERE line_id IS NOT NULL
