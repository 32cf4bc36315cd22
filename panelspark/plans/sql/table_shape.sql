-- Row and column counts of the four raw tables.
SELECT 'adoption_rows' AS table_name, (SELECT count(*) FROM adoption_rows)::BIGINT AS rows, (SELECT count(*) FROM (DESCRIBE adoption_rows))::INTEGER AS columns
UNION ALL SELECT 'survey_rows', (SELECT count(*) FROM survey_rows)::BIGINT, (SELECT count(*) FROM (DESCRIBE survey_rows))::INTEGER
UNION ALL SELECT 'pesticide_rows', (SELECT count(*) FROM pesticide_rows)::BIGINT, (SELECT count(*) FROM (DESCRIBE pesticide_rows))::INTEGER
UNION ALL SELECT 'export_files', (SELECT count(*) FROM export_files)::BIGINT, (SELECT count(*) FROM (DESCRIBE export_files))::INTEGER
