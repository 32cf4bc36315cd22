-- Each distinct (table_name, attribute) pair with its keyword crop, corn first.
SELECT table_name, attribute,
       CASE WHEN contains(lower(coalesce(table_name, '')), 'corn') OR contains(lower(coalesce(attribute, '')), 'corn') THEN 'corn'
            WHEN contains(lower(coalesce(table_name, '')), 'soy') OR contains(lower(coalesce(attribute, '')), 'soy') THEN 'soybeans'
       END AS crop
FROM (SELECT DISTINCT table_name, attribute FROM adoption_rows)
