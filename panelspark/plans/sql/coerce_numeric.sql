-- Each distinct crop cell text parsed strictly by the number grammar.
WITH crop_cells AS (SELECT corn, soybeans, wheat, cotton, vegetables_and_fruit, rice, orchards_and_grapes, alfalfa, pasture_and_hay, other_crops FROM pesticide_rows),
melted AS (SELECT raw FROM crop_cells UNPIVOT INCLUDE NULLS (raw FOR crop IN (corn, soybeans, wheat, cotton, vegetables_and_fruit, rice, orchards_and_grapes, alfalfa, pasture_and_hay, other_crops)))
SELECT raw, CASE WHEN regexp_full_match(regexp_replace(raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(regexp_replace(raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(raw, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS value
FROM (SELECT DISTINCT raw FROM melted)
