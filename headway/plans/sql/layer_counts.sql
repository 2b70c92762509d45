-- Row counts of each layer.
SELECT 'bronze' AS layer, count(*)::BIGINT AS n_rows FROM bronze_arrivals
UNION ALL SELECT 'quarantine', count(*)::BIGINT FROM ({quarantine_messages}) q
UNION ALL SELECT 'raw', count(*)::BIGINT FROM raw_loads
UNION ALL SELECT 'silver', count(*)::BIGINT FROM ({silver_arrivals_batch}) s
UNION ALL SELECT 'silver_completed', count(*) FILTER (WHERE completed)::BIGINT
          FROM ({silver_arrivals_batch}) s2
