-- Rows repeating a raw (state, compound, year) key, and rows repeating entirely; NULLs equal.
SELECT ((SELECT count(*) FROM pesticide_rows) - (SELECT count(*) FROM (SELECT DISTINCT state, compound, year FROM pesticide_rows)))::BIGINT AS duplicates,
       ((SELECT count(*) FROM pesticide_rows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pesticide_rows)))::BIGINT AS exact_duplicates
