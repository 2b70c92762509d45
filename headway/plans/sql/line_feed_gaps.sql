-- Gaps of over ten minutes between a polled line's ingest times within a run, counting the run's start and end.
WITH runs AS ({collection_runs}),
times AS (
    SELECT line_id, line_name, run_start, unnest([run_start, run_end]) AS moment
    FROM runs CROSS JOIN line_catalog WHERE mode = 'metro'
    UNION ALL
    SELECT line_id, l.line_name, run_start, ingested_at
    FROM bronze_arrivals b JOIN line_catalog l USING (line_id) JOIN runs ON ingested_at BETWEEN run_start AND run_end
    WHERE mode = 'metro'
),
pairs AS (SELECT *, lag(moment) OVER (PARTITION BY line_id, run_start ORDER BY moment) AS before FROM times)
SELECT line_id, line_name, run_start, before AS gap_start, moment AS gap_end, (epoch_us(moment) - epoch_us(before)) / 1e6 AS gap_s
FROM pairs WHERE epoch_us(moment) - epoch_us(before) > 600000000
