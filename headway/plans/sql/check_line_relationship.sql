-- Staged line ids that are not in the line list.
SELECT line_id, count(*)::BIGINT AS n_rows
FROM ({stage_arrivals}) s
WHERE line_id IS NOT NULL AND line_id NOT IN (SELECT line_id FROM line_catalog)
GROUP BY line_id
