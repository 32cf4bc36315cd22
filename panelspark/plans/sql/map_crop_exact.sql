-- Each crop column of the pesticide table with the panel crop its name maps to exactly.
SELECT column_name,
       CASE WHEN lower(trim(column_name)) IN ('corn', 'soybeans') THEN lower(trim(column_name)) END AS crop
FROM (DESCRIBE pesticide_rows)
WHERE column_name NOT IN ('state_fips_code', 'state', 'compound', 'year', 'units')
