-- Per line, runs of consecutive polls with the same highest severity.
WITH s AS ({explode_line_status_payloads}),
polls AS (
    SELECT line_id, ingested_at, max(status_severity) AS sev
    FROM s WHERE status_severity IS NOT NULL GROUP BY 1, 2
),
f AS (
    SELECT *, CASE WHEN lag(sev) OVER w IS NULL OR lag(sev) OVER w <> sev THEN 1 ELSE 0 END AS starts
    FROM polls WINDOW w AS (PARTITION BY line_id ORDER BY ingested_at)
),
g AS (
    SELECT *, sum(starts) OVER (PARTITION BY line_id ORDER BY ingested_at
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pid
    FROM f
),
p AS (
    SELECT line_id, min(sev) AS status_severity, min(ingested_at) AS period_start, count(*)::BIGINT AS n_polls
    FROM g GROUP BY line_id, pid
)
SELECT line_id, status_severity, period_start,
       lead(period_start) OVER (PARTITION BY line_id ORDER BY period_start) AS period_end, n_polls
FROM p
