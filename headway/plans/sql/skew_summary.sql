-- Seconds from event time to ingest time over arrival messages.
WITH m AS (
    SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                THEN decode(value) END AS j
    FROM feed_messages
    WHERE topic = 'transit.arrivals'
),
t AS (
    SELECT json_extract_string(j, '$.event_type') AS event_type,
           try_cast(json_extract_string(j, '$.event_ts') AS TIMESTAMPTZ) AS event_ts,
           try_cast(json_extract_string(j, '$.ingested_at') AS TIMESTAMPTZ) AS ingested_at
    FROM m
),
s AS (
    SELECT (epoch_us(ingested_at) - epoch_us(event_ts))::DOUBLE / 1000000 AS skew_s
    FROM t
    WHERE event_type = 'arrival' AND event_ts IS NOT NULL AND ingested_at IS NOT NULL
)
SELECT count(skew_s)::BIGINT AS n, min(skew_s)::DOUBLE AS min_s, avg(skew_s)::DOUBLE AS avg_s,
       quantile_cont(skew_s, 0.5)::DOUBLE AS p50_s, quantile_cont(skew_s, 0.99)::DOUBLE AS p99_s,
       max(skew_s)::DOUBLE AS max_s
FROM s
