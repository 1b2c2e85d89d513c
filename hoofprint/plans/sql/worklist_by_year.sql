-- The distinct result urls in the year indexes of 2010 to 2024, numbered for each race code.
WITH links AS (
    SELECT DISTINCT race_code, course_id, replace(replace(course, ' ', '-'), '''', '') AS name,
           as_date((entry ->> 'raceDatetime')[1:10]) AS race_date, (entry ->> 'raceInstanceUid')::BIGINT AS race_id,
           'https://turf.example/results/' || course_id || '/' || name || '/' || race_date || '/' || race_id AS url
    FROM (SELECT *, unnest(entries) AS entry FROM year_index_fetches) JOIN courses USING (course_id)
)
SELECT race_code, url, row_number() OVER (PARTITION BY race_code ORDER BY race_date, name, url) AS seq,
       course_id, race_date, race_id
FROM links WHERE url IS NOT NULL
