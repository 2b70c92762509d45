-- Gaps between consecutive predictions of one train at one station, per line.
WITH p AS ({_kept_predictions}),
g AS (
    SELECT line_id,
           (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (
               PARTITION BY line_id, vehicle_id, naptan_id ORDER BY event_ts)))::DOUBLE / 1000000 AS gap_s
    FROM p
)
SELECT line_id, count(*)::BIGINT AS n_gaps,
       quantile_cont(gap_s, 0.5)::DOUBLE AS p50_gap_s, quantile_cont(gap_s, 0.99)::DOUBLE AS p99_gap_s,
       max(gap_s)::DOUBLE AS max_gap_s, count(*) FILTER (WHERE gap_s > 600)::BIGINT AS n_over_10min
FROM g WHERE gap_s IS NOT NULL
GROUP BY line_id
