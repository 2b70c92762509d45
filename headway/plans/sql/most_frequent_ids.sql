-- The source id with the most rows (ties by id, null first).
SELECT 1::INTEGER AS rank, id, n_rows FROM (
    SELECT id, count(*)::BIGINT AS n_rows FROM bronze_arrivals GROUP BY id
    ORDER BY n_rows DESC, id ASC NULLS FIRST LIMIT 1)
