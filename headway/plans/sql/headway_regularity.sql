-- Seconds between completed arrivals at each platform within a run of the poller, and the mean wait they mean.
WITH seen AS (
    SELECT a.line_id, a.naptan_id, trim(p.platform_name, ' ') AS platform, a.last_event_seen AS moment
    FROM ({silver_arrivals_batch}) a JOIN ({_kept_predictions}) p
      ON a.line_id IS NOT DISTINCT FROM p.line_id AND a.vehicle_id = p.vehicle_id
     AND a.naptan_id IS NOT DISTINCT FROM p.naptan_id AND a.last_event_seen = p.event_ts
    WHERE a.completed
),
gaps AS (
    SELECT line_id, naptan_id, platform, (epoch_us(moment) - epoch_us(lag(moment) OVER (
        PARTITION BY line_id, naptan_id, platform, run_start ORDER BY moment))) / 1e6 AS gap
    FROM seen JOIN ({collection_runs}) r ON moment >= run_start - INTERVAL 10 MINUTE AND moment <= run_end
)
SELECT line_id, naptan_id, platform, count(gap)::BIGINT AS n_headways, avg(gap) AS avg_headway_s, max(gap) AS max_headway_s,
       sum(gap * gap) / nullif(2 * sum(gap), 0) AS avg_wait_s,
       sum(gap * gap) / nullif(2 * sum(gap), 0) / (avg(gap) / 2) AS wait_ratio
FROM gaps WHERE gap IS NOT NULL GROUP BY line_id, naptan_id, platform
