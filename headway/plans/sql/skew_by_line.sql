-- Event-to-ingest skew of bronze arrival rows, summarised per line.
WITH s AS (
    SELECT line_id, (epoch_us(ingested_at) - epoch_us(event_ts))::DOUBLE / 1000000 AS skew_s
    FROM bronze_arrivals
    WHERE event_type = 'arrival' AND ingested_at IS NOT NULL AND event_ts IS NOT NULL
)
SELECT line_id, count(*)::BIGINT AS n, min(skew_s)::DOUBLE AS min_s, avg(skew_s)::DOUBLE AS avg_s,
       quantile_cont(skew_s, 0.5)::DOUBLE AS p50_s, quantile_cont(skew_s, 0.99)::DOUBLE AS p99_s,
       max(skew_s)::DOUBLE AS max_s
FROM s GROUP BY line_id
