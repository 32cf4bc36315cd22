-- Each distinct raw compound label with its surrounding Unicode white space removed.
SELECT raw, regexp_replace(raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS compound
FROM (SELECT DISTINCT compound AS raw FROM pesticide_rows)
