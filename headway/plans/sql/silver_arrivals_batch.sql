-- One row per train arrival at a station, built with lag and a running sum.
WITH preds AS ({_kept_predictions}),
flagged AS (
    SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                     OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) > 600000000
                   THEN 1 ELSE 0 END AS starts
    FROM preds
    WINDOW w AS (PARTITION BY line_id, vehicle_id, naptan_id ORDER BY event_ts)
),
sessions AS (
    SELECT *, sum(starts) OVER (PARTITION BY line_id, vehicle_id, naptan_id ORDER BY event_ts
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM flagged
),
arrivals AS (
    SELECT min(event_ts) AS session_start,
           max(event_ts) + INTERVAL 10 MINUTE AS session_end,
           line_id, vehicle_id, naptan_id,
           first(expected_ts ORDER BY event_ts) AS first_expected,
           last(expected_ts ORDER BY event_ts) AS last_expected,
           min(time_to_station) AS lowest_tts,
           max(event_ts) AS last_event_seen,
           count(*)::BIGINT AS n_predictions
    FROM sessions
    GROUP BY line_id, vehicle_id, naptan_id, sid
)
SELECT session_start, session_end, line_id, vehicle_id, naptan_id, first_expected, last_expected,
       lowest_tts, last_event_seen, n_predictions,
       lowest_tts <= 60 AS completed,
       (epoch_us(last_expected) // 1000000 - epoch_us(first_expected) // 1000000)::BIGINT AS delay_s
FROM arrivals
