-- Per saved response: messages produced, and records rejected or suppressed as seen before.
WITH e AS (
    SELECT response_id, feed, line_id AS request_line_id, fetched_at,
           unnest(json_extract(body, '$[*]')) AS r
    FROM api_responses
),
ek AS (
    SELECT *, CASE WHEN json_type(r) = 'OBJECT' THEN json_keys(r) ELSE [] END AS keys FROM e
),
arrival_ok AS (
    SELECT response_id FROM ek
    WHERE feed = 'arrivals'
      AND list_has_all(keys, ['timestamp', 'lineId', 'timeToStation', 'id', 'vehicleId', 'naptanId',
                              'stationName', 'lineName', 'platformName', 'currentLocation',
                              'expectedArrival', 'timeToLive', 'modeName'])
      AND json_extract_string(r, '$.lineId') IN (SELECT line_id FROM line_catalog WHERE mode = 'metro')
),
arrival_bad AS (
    SELECT response_id FROM ek
    WHERE feed = 'arrivals'
      AND NOT (list_has_all(keys, ['timestamp', 'lineId', 'timeToStation', 'id', 'vehicleId', 'naptanId',
                                   'stationName', 'lineName', 'platformName', 'currentLocation',
                                   'expectedArrival', 'timeToLive', 'modeName'])
               AND coalesce(json_extract_string(r, '$.lineId') IN (SELECT line_id FROM line_catalog
                                                                    WHERE mode = 'metro'), false))
),
line_el AS (
    SELECT * FROM ek WHERE feed = 'line_status'
),
entries AS (
    SELECT response_id, fetched_at, json_extract_string(r, '$.id') AS line_id,
           unnest(json_extract(r, '$.lineStatuses[*]')) AS s
    FROM line_el WHERE list_has_all(keys, ['id', 'lineStatuses'])
),
status_bad AS (
    SELECT response_id FROM line_el WHERE NOT list_has_all(keys, ['id', 'lineStatuses'])
    UNION ALL
    SELECT response_id FROM entries
    WHERE NOT (json_type(s) = 'OBJECT' AND list_contains(json_keys(s), 'statusSeverity'))
),
statuses AS (
    SELECT response_id, fetched_at AS ingested_at, fetched_at AS event_ts, line_id,
           try_cast(json_extract_string(s, '$.statusSeverity') AS INTEGER) AS sev,
           json_extract_string(s, '$.statusSeverityDescription') AS descr,
           json_extract_string(s, '$.validityPeriods[0].validFrom') AS vf,
           json_extract_string(s, '$.validityPeriods[0].validTo') AS vt,
           json_extract_string(s, '$.reason') AS reason
    FROM entries
    WHERE json_type(s) = 'OBJECT' AND list_contains(json_keys(s), 'statusSeverity')
),
status_kept AS (
    SELECT response_id FROM (
        SELECT response_id, row_number() OVER (
            PARTITION BY line_id, sev, descr, vf, vt, reason
            ORDER BY ingested_at, event_ts, response_id) AS rn
        FROM statuses) WHERE rn = 1
),
disruptions AS (
    SELECT response_id, fetched_at AS ingested_at,
           coalesce(try_cast(nullif(json_extract_string(r, '$.lastUpdate'), '') AS TIMESTAMPTZ),
                    fetched_at) AS event_ts,
           request_line_id AS line_id,
           json_extract_string(r, '$.category') AS c1,
           json_extract_string(r, '$.categoryDescription') AS c2,
           json_extract_string(r, '$.description') AS c3,
           CASE WHEN json_type(r, '$.affectedRoutes') <> 'NULL'
                THEN json_extract(r, '$.affectedRoutes')::VARCHAR END AS c4,
           CASE WHEN json_type(r, '$.affectedStops') <> 'NULL'
                THEN json_extract(r, '$.affectedStops')::VARCHAR END AS c5,
           json_extract_string(r, '$.closureText') AS c6
    FROM ek WHERE feed = 'disruptions' AND list_contains(keys, 'category')
),
disruption_bad AS (
    SELECT response_id FROM ek WHERE feed = 'disruptions' AND NOT list_contains(keys, 'category')
),
disruption_kept AS (
    SELECT response_id FROM (
        SELECT response_id, row_number() OVER (
            PARTITION BY line_id, c1, c2, c3, c4, c5, c6
            ORDER BY ingested_at, event_ts, response_id) AS rn
        FROM disruptions) WHERE rn = 1
),
produced AS (
    SELECT response_id, count(*) AS n FROM (
        SELECT response_id FROM arrival_ok
        UNION ALL SELECT response_id FROM status_kept
        UNION ALL SELECT response_id FROM disruption_kept) GROUP BY 1
),
skipped AS (
    SELECT response_id, sum(n) AS n FROM (
        SELECT response_id, 1 AS n FROM arrival_bad
        UNION ALL SELECT response_id, 1 FROM status_bad
        UNION ALL SELECT response_id, 1 FROM disruption_bad
        UNION ALL SELECT response_id, 1 FROM statuses
        UNION ALL SELECT response_id, 1 FROM disruptions
        UNION ALL SELECT response_id, -1 FROM status_kept
        UNION ALL SELECT response_id, -1 FROM disruption_kept) GROUP BY 1
)
SELECT a.response_id, a.feed,
       coalesce(p.n, 0)::BIGINT AS n_produced,
       coalesce(s.n, 0)::BIGINT AS n_skipped
FROM api_responses a
LEFT JOIN produced p USING (response_id)
LEFT JOIN skipped s USING (response_id)
