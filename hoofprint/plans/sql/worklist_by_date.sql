-- The distinct result urls in the daily indexes of 2012 to 2024, numbered.
WITH anchors AS (
    SELECT unnest(regexp_extract_all(body, '<a [^>]*data-test-selector="link-listCourseNameLink"[^>]*>')) AS tag
    FROM index_pages
    WHERE http_status = 200
      AND as_date(replace(url, 'https://turf.example/results/', '')) BETWEEN '2012-01-01' AND '2024-12-31'
), links AS (
    SELECT DISTINCT 'https://turf.example' || decoded(regexp_extract(tag, 'href="([^"]*)"', 1)) AS url,
           string_split(url, '/') AS parts, parts[5] AS course_id, as_date(parts[7]) AS race_date,
           as_id(parts[8]) AS race_id
    FROM anchors
)
SELECT url, row_number() OVER (ORDER BY race_date, parts[6], url) AS seq, course_id, race_date, race_id
FROM links SEMI JOIN courses USING (course_id)
WHERE len(parts) = 8 AND parts[3:4] = ['turf.example', 'results'] AND race_date IS NOT NULL AND race_id IS NOT NULL
