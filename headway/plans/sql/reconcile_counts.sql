-- Source against landed counts per hour of one day, plus the day's total row.
WITH s AS ({source_counts_by_hour}), l AS ({landed_counts_by_hour}),
h AS (
    SELECT coalesce(s.hour, l.hour) AS hour,
           coalesce(s.n_source, 0)::BIGINT AS n_source,
           coalesce(l.n_landed, 0)::BIGINT AS n_landed
    FROM s FULL OUTER JOIN l ON s.hour = l.hour
    WHERE coalesce(s.n_source, 0) <> 0 OR coalesce(l.n_landed, 0) <> 0
)
SELECT hour, n_source, n_landed, (n_source - n_landed)::BIGINT AS diff, n_source = n_landed AS matches
FROM h
UNION ALL
SELECT NULL, coalesce(sum(n_source), 0)::BIGINT, coalesce(sum(n_landed), 0)::BIGINT,
       coalesce(sum(n_source - n_landed), 0)::BIGINT,
       coalesce(sum(n_source - n_landed), 0) = 0
FROM h
