-- Count and percentage of placeholder-vehicle rows.
SELECT count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE vehicle_id = '000')::BIGINT AS n_unattributable,
       (CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE vehicle_id = '000') / count(*) END)::DOUBLE AS pct
FROM bronze_arrivals
