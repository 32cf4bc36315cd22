-- NULL counts of the pesticide table's raw key columns.
SELECT 'state' AS column_name, count(*) FILTER (WHERE state IS NULL)::BIGINT AS null_count FROM pesticide_rows
UNION ALL SELECT 'compound', count(*) FILTER (WHERE compound IS NULL)::BIGINT FROM pesticide_rows
UNION ALL SELECT 'year', count(*) FILTER (WHERE year IS NULL)::BIGINT FROM pesticide_rows
