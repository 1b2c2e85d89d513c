-- The courses and regions that the standing search terms find.
WITH terms AS (SELECT unnest(['park', 'CIRCUIT', 'gb', 'GB', 'SÃO', '''s h', '(aw)']) AS term)
SELECT term, 'course' AS kind, course_id AS code, course AS name
FROM terms, courses
WHERE CASE WHEN term IN (SELECT region_code FROM courses) THEN region_code = term
           ELSE contains(lower(course), lower(term)) END
UNION
SELECT term, 'region', region_code, region_name FROM terms, courses WHERE contains(lower(region_name), lower(term))
