-- Every fetch of a year index of 2010 to 2024, with its list of races if it is readable.
WITH fetches AS (
    SELECT *, string_split(url, '/') AS parts, CASE WHEN http_status = 200 THEN try_cast(body AS JSON) END AS document
    FROM index_pages
    WHERE regexp_full_match(url, 'https://turf\.example/profile/course/filter/results/\d+/\d{4}/(flat|jumps)/all-races')
)
SELECT fetch_id, parts[8] AS course_id, as_whole(parts[9]) AS year, parts[10] AS race_code,
       coalesce(json_type(document) = 'OBJECT', false) AS readable,
       json_extract(document, '$.data.principleRaceResults[*]') AS entries
FROM fetches WHERE year BETWEEN 2010 AND 2024
