-- Reliability windows within ten minutes of a collection run's start or end.
WITH w AS ({window_reliability}), r AS ({collection_runs})
SELECT w.window_start, w.line_id, w.naptan_id,
       (r.run_start IS NULL
        OR w.window_start < r.run_start + INTERVAL 10 MINUTE
        OR w.window_end > r.run_end - INTERVAL 10 MINUTE) AS truncated
FROM w LEFT JOIN r
  ON w.window_start >= r.run_start - INTERVAL 10 MINUTE AND w.window_start <= r.run_end
