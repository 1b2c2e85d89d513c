-- The races that the defining request of each output lists, with the dates that they are listed under.
WITH anchors AS (
    SELECT as_date(replace(url, 'https://turf.example/results/', '')) AS day,
           unnest(regexp_extract_all(body, '<a [^>]*data-test-selector="link-listCourseNameLink"[^>]*>')) AS tag
    FROM index_pages WHERE http_status = 200
), by_day AS (
    SELECT day, string_split(decoded(regexp_extract(tag, 'href="([^"]*)"', 1)), '/') AS parts, parts[3] AS course_id,
           as_id(parts[6]) AS race_id, as_date(parts[5]) AS race_date
    FROM anchors WHERE len(parts) = 6 AND parts[1:2] = ['', 'results'] AND as_date(parts[5]) IS NOT NULL
), by_year AS (
    SELECT year, race_code, course_id, (entry ->> 'raceInstanceUid')::BIGINT AS race_id,
           as_date((entry ->> 'raceDatetime')[1:10]) AS race_date
    FROM (SELECT *, unnest(entries) AS entry FROM year_index_fetches)
    WHERE as_date((entry ->> 'raceDatetime')[1:10]) IS NOT NULL
), wanted AS (
    SELECT request_id, type_arg, race_id, race_date FROM request_courses JOIN by_day USING (course_id)
    WHERE CASE WHEN date_arg IS NULL THEN list_contains(dates, day) ELSE day BETWEEN dates[1] AND dates[-1] END
    UNION
    SELECT request_id, type_arg, race_id, race_date FROM request_courses JOIN by_year USING (course_id)
    WHERE type_arg = race_code AND year BETWEEN years[1] AND years[-1]
)
SELECT output_path, type_arg, race_id, min(race_date) AS first_listed, max(race_date) AS last_listed
FROM wanted JOIN queue_outputs USING (request_id) WHERE race_id IS NOT NULL GROUP BY ALL
