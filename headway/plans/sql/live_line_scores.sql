-- Each polled line's arrivals in the hour that ended 12 minutes before the newest event, with its latest status.
WITH t AS (SELECT max(event_ts) AS now FROM ({_kept_predictions})),
s AS (
    SELECT line_id, status_severity, status_severity_description, ingested_at AS status_ts
    FROM ({explode_line_status_payloads}), t WHERE ingested_at <= now
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC, status_severity DESC NULLS LAST,
                                                             status_severity_description NULLS LAST) = 1
),
a AS (
    SELECT line_id, count(*) AS n_total, count(*) FILTER (WHERE completed) AS n_completed,
           quantile_cont(CASE WHEN completed THEN delay_s END, 0.5) AS p50_delay_s
    FROM ({silver_arrivals_batch}), t
    WHERE last_event_seen > now - INTERVAL 72 MINUTE AND last_event_seen <= now - INTERVAL 12 MINUTE GROUP BY line_id
),
u AS (
    SELECT line_id, count(*) AS n_unattributable FROM ({unattributable_rows}), t
    WHERE event_ts > now - INTERVAL 72 MINUTE AND event_ts <= now - INTERVAL 12 MINUTE GROUP BY line_id
)
SELECT l.line_id, l.line_name, now - INTERVAL 12 MINUTE AS as_of, coalesce(n_total, 0)::BIGINT AS n_total,
       coalesce(n_completed, 0)::BIGINT AS n_completed, 100.0 * n_completed / n_total AS completed_pct, p50_delay_s,
       coalesce(n_unattributable, 0)::BIGINT AS n_unattributable, status_severity, status_severity_description, status_ts
FROM line_catalog l CROSS JOIN t LEFT JOIN a USING (line_id) LEFT JOIN u USING (line_id) LEFT JOIN s USING (line_id)
WHERE l.mode = 'metro'
