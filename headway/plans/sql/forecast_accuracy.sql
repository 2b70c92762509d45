-- Errors of all forecasts but the last of each completed arrival, by line and minutes ahead.
WITH made AS (
    SELECT p.line_id, (p.time_to_station // 300 * 5)::INTEGER AS horizon_min,
           epoch_us(a.last_expected) // 1000000 - epoch_us(p.expected_ts) // 1000000 AS error_s
    FROM ({silver_arrivals_batch}) a JOIN ({_kept_predictions}) p
      ON a.line_id IS NOT DISTINCT FROM p.line_id AND a.vehicle_id = p.vehicle_id
     AND a.naptan_id IS NOT DISTINCT FROM p.naptan_id
     AND p.event_ts >= a.session_start AND p.event_ts < a.last_event_seen
    WHERE a.completed AND a.last_expected IS NOT NULL AND p.expected_ts IS NOT NULL AND p.time_to_station IS NOT NULL
)
SELECT line_id, horizon_min, count(*)::BIGINT AS n_predictions, avg(error_s) AS avg_error_s,
       quantile_cont(abs(error_s), 0.5) AS p50_abs_error_s, quantile_cont(abs(error_s), 0.9) AS p90_abs_error_s,
       100.0 * count(*) FILTER (WHERE abs(error_s) <= 60) / count(*) AS pct_within_60
FROM made GROUP BY line_id, horizon_min
