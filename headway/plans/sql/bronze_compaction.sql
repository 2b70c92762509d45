-- Compaction keeps exactly the rows of the bronze table.
SELECT * FROM bronze_arrivals
