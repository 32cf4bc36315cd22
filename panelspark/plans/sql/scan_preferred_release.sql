-- Every row of the chosen adoption release: the 2024 file if present, else the greatest name.
WITH chosen AS (
    SELECT coalesce(max(file_name) FILTER (WHERE file_name = 'biotech-crops-all-tables-2024.csv'), max(file_name)) AS chosen
    FROM adoption_rows WHERE regexp_full_match(file_name, 'biotech-crops-all-tables-.*\.csv')
), release_rows AS (
    SELECT a.* FROM adoption_rows a JOIN chosen c ON a.file_name = c.chosen
)
SELECT file_name, attribute, state, year, value, table_name FROM release_rows
