-- Arrival-topic messages in each UTC hour of the last full day of broker messages.
WITH hours AS (
    SELECT (SELECT timezone('UTC', CAST(CAST(timezone('UTC', max("timestamp")) AS DATE) - 1 AS TIMESTAMP))
            FROM feed_messages WHERE topic = 'transit.arrivals') + to_hours(h) AS hour
    FROM range(24) t(h)
)
SELECT h.hour,
       (SELECT count(*) FROM feed_messages m
        WHERE m.topic = 'transit.arrivals'
          AND m."timestamp" >= h.hour AND m."timestamp" < h.hour + INTERVAL 1 HOUR)::BIGINT AS n_source
FROM hours h
