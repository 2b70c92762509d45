-- Arrivals of the streaming branch against those rebuilt from the warehouse's raw table.
WITH s AS (WITH bronze_arrivals AS ({bronze_backfill_batch}) SELECT * FROM ({silver_arrivals_batch})),
w AS (
    WITH bronze_arrivals AS (
        SELECT * EXCLUDE (event_type, prediction_id), 'arrival' AS event_type, prediction_id AS id
        FROM ({earliest_predictions}) WHERE event_ts IS NOT NULL
    )
    SELECT * FROM ({silver_arrivals_batch})
)
SELECT coalesce(s.line_id, w.line_id) AS line_id, coalesce(s.vehicle_id, w.vehicle_id) AS vehicle_id,
       coalesce(s.naptan_id, w.naptan_id) AS naptan_id, coalesce(s.session_start, w.session_start) AS session_start,
       CASE WHEN w.session_start IS NULL THEN 'stream_only' WHEN s.session_start IS NULL THEN 'warehouse_only'
            WHEN s.session_end = w.session_end AND s.first_expected IS NOT DISTINCT FROM w.first_expected
             AND s.last_expected IS NOT DISTINCT FROM w.last_expected AND s.lowest_tts IS NOT DISTINCT FROM w.lowest_tts
             AND s.last_event_seen = w.last_event_seen AND s.n_predictions = w.n_predictions
             AND s.completed IS NOT DISTINCT FROM w.completed AND s.delay_s IS NOT DISTINCT FROM w.delay_s
            THEN 'equal' ELSE 'differs' END AS outcome,
       s.completed AS stream_completed, w.completed AS warehouse_completed,
       s.delay_s AS stream_delay_s, w.delay_s AS warehouse_delay_s
FROM s FULL JOIN w
  ON s.line_id IS NOT DISTINCT FROM w.line_id AND s.vehicle_id IS NOT DISTINCT FROM w.vehicle_id
 AND s.naptan_id IS NOT DISTINCT FROM w.naptan_id AND s.session_start = w.session_start
