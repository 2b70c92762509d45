-- Rows per (line, vehicle, station, event time), summarised over keys.
WITH c AS (
    SELECT count(*) AS rows FROM bronze_arrivals
    WHERE vehicle_id IS NOT NULL AND vehicle_id <> '000'
    GROUP BY line_id, vehicle_id, naptan_id, event_ts
)
SELECT count(rows)::BIGINT AS n, min(rows)::DOUBLE AS min_v, avg(rows)::DOUBLE AS avg_v,
       quantile_cont(rows, 0.5)::DOUBLE AS p50_v, quantile_cont(rows, 0.99)::DOUBLE AS p99_v,
       max(rows)::DOUBLE AS max_v
FROM c
