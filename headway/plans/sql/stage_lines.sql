-- The line list projected for lookups.
SELECT line_id, line_name, mode FROM line_catalog
