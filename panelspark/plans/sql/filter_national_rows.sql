-- Each distinct adoption state label and whether it denotes the national total.
SELECT state,
       coalesce(s IN ('u.s.', 'us', 'u.s', 'united states', 'all', 'total')
                OR contains(s, 'united states')
                OR regexp_matches(s, '\bu\.?s\.?\b'), false) AS national
FROM (SELECT state, lower(regexp_replace(state, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS s FROM (SELECT DISTINCT state FROM adoption_rows))
