-- File loads in the hour up to the newest load: rows loaded and rows that parse as objects.
SELECT source_file, loaded_at,
       CASE WHEN count(*) = count(*) FILTER (WHERE json_valid(raw) AND json_type(raw) = 'OBJECT')
            THEN 'loaded' ELSE 'partially_loaded' END AS status,
       count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE json_valid(raw) AND json_type(raw) = 'OBJECT')::BIGINT AS row_parsed
FROM raw_loads
WHERE loaded_at > (SELECT max(loaded_at) FROM raw_loads) - INTERVAL 1 HOUR
  AND loaded_at <= (SELECT max(loaded_at) FROM raw_loads)
GROUP BY source_file, loaded_at
