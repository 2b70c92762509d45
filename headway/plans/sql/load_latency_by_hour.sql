-- Whole seconds from ingest to load per ingest hour, over the last day of loads.
WITH r AS (
    SELECT try_cast(json_extract_string(raw, '$.ingested_at') AS TIMESTAMPTZ) AS ingested_at, loaded_at
    FROM raw_loads
    WHERE loaded_at >= (SELECT max(loaded_at) FROM raw_loads) - INTERVAL 24 HOUR
),
l AS (
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ingested_at))) AS ingest_hour,
           epoch_us(loaded_at) // 1000000 - epoch_us(ingested_at) // 1000000 AS latency_s
    FROM r
)
SELECT ingest_hour, count(*)::BIGINT AS n_rows,
       CAST(round(quantile_cont(latency_s, 0.5)) AS BIGINT) AS p50_s,
       CAST(round(quantile_cont(latency_s, 0.95)) AS BIGINT) AS p95_s,
       min(latency_s)::BIGINT AS min_s, max(latency_s)::BIGINT AS max_s
FROM l
GROUP BY 1
