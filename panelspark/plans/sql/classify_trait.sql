-- Each distinct attribute with its trait bucket, herbicide first.
SELECT attribute,
       CASE WHEN contains(lower(coalesce(attribute, '')), 'herbicide') THEN 'ht'
            WHEN contains(lower(coalesce(attribute, '')), 'insect') OR contains(lower(coalesce(attribute, '')), 'bt') THEN 'ir'
       END AS bucket
FROM (SELECT DISTINCT attribute FROM adoption_rows)
