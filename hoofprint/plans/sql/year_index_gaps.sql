-- The state of every course's year index for 2010 to 2024 and both codes.
WITH wanted AS (
    SELECT course_id, year::INT AS year, race_code
    FROM courses, range(2010, 2025) AS years(year), (VALUES ('flat'), ('jumps')) AS codes(race_code)
), listed AS (
    SELECT fetch_id, unnest(entries) ->> 'raceInstanceUid' AS race_id FROM year_index_fetches
)
SELECT course_id, year, race_code, count(DISTINCT fetch_id) AS fetches, count(DISTINCT race_id) AS races,
       CASE WHEN fetches = 0 THEN 'missing' WHEN NOT bool_or(readable) THEN 'failed'
            WHEN races = 0 THEN 'empty' ELSE 'listed' END AS state
FROM wanted LEFT JOIN year_index_fetches USING (course_id, year, race_code) LEFT JOIN listed USING (fetch_id)
GROUP BY course_id, year, race_code
