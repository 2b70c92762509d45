-- Newest kept bronze event time against the newest arrival a streamed pass emits.
WITH k AS (
    SELECT max(event_ts) AS b FROM bronze_arrivals WHERE vehicle_id <> '000' AND event_type = 'arrival'
),
m AS (
    SELECT (SELECT b FROM k) AS b,
           (SELECT max(a.last_event_seen) FROM ({silver_arrivals_batch}) a
            WHERE a.session_end <= date_trunc('millisecond', (SELECT b FROM k)) - INTERVAL 2 MINUTE) AS s
)
SELECT b AS bronze_max_event_ts, s AS silver_max_last_seen,
       ((epoch_us(b) - epoch_us(s)) / 1000000.0)::DOUBLE AS lag_s
FROM m
