-- Raw rows per UTC ingest hour of the last full day of broker messages.
WITH r AS (
    SELECT try_cast(json_extract_string(raw, '$.ingested_at') AS TIMESTAMPTZ) AS ingested_at
    FROM raw_loads
)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ingested_at))) AS hour, count(*)::BIGINT AS n_landed
FROM r
WHERE ingested_at >= (SELECT timezone('UTC', CAST(CAST(timezone('UTC', max("timestamp")) AS DATE) - 1 AS TIMESTAMP))
                      FROM feed_messages WHERE topic = 'transit.arrivals')
  AND ingested_at < (SELECT timezone('UTC', CAST(CAST(timezone('UTC', max("timestamp")) AS DATE) AS TIMESTAMP))
                     FROM feed_messages WHERE topic = 'transit.arrivals')
GROUP BY 1
