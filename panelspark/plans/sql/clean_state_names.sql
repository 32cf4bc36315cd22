-- Each distinct raw state spelling, stripped, single-spaced and title-cased per letter run.
SELECT raw, CASE WHEN raw IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(regexp_replace(raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '(\pL+|\PL+)'), lambda p: upper(p[1]) || lower(p[2:])), '') END AS state
FROM (SELECT DISTINCT raw FROM (SELECT state AS raw FROM pesticide_rows UNION ALL SELECT state FROM survey_rows))
