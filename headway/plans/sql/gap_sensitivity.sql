-- Arrivals, completed, median drift and outliers for session gaps of 5, 10 and 15 minutes.
WITH preds AS ({_kept_predictions}),
g AS (
    SELECT 5 AS gap_minutes, * FROM preds
    UNION ALL SELECT 10, * FROM preds
    UNION ALL SELECT 15, * FROM preds
),
flagged AS (
    SELECT *,
           CASE WHEN lag(event_ts) OVER w IS NULL
                  OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) > gap_minutes * 60000000
                THEN 1 ELSE 0 END AS starts
    FROM g
    WINDOW w AS (PARTITION BY g.gap_minutes, line_id, vehicle_id, naptan_id ORDER BY event_ts)
),
sessions AS (
    SELECT *, sum(starts) OVER (PARTITION BY gap_minutes, line_id, vehicle_id, naptan_id
                                ORDER BY event_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM flagged
),
arrivals AS (
    SELECT gap_minutes,
           min(time_to_station) <= 60 AS completed,
           epoch_us(last(expected_ts ORDER BY event_ts)) // 1000000
             - epoch_us(first(expected_ts ORDER BY event_ts)) // 1000000 AS delay_s
    FROM sessions
    GROUP BY gap_minutes, line_id, vehicle_id, naptan_id, sid
)
SELECT gap_minutes::INTEGER AS gap_minutes,
       count(*)::BIGINT AS n_arrivals,
       count(*) FILTER (WHERE completed)::BIGINT AS n_completed,
       quantile_cont(CASE WHEN completed THEN delay_s END, 0.5)::DOUBLE AS p50_delay_s,
       count(*) FILTER (WHERE completed AND delay_s > 3600)::BIGINT AS n_outliers
FROM arrivals
GROUP BY gap_minutes
