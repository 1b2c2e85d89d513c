-- The state of the daily index for every day of 2012 to 2024.
WITH days AS (
    SELECT day::DATE AS race_date, 'https://turf.example/results/' || race_date AS url
    FROM generate_series(DATE '2012-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS calendar(day)
), anchors AS (
    SELECT fetch_id, unnest(regexp_extract_all(body, '<a [^>]*"link-listCourseNameLink"[^>]*>')) AS tag
    FROM index_pages WHERE http_status = 200
), listed AS (
    SELECT fetch_id, as_id(regexp_extract(tag, 'href="/results/\d+/[^/"]+/[^/"]+/(\d+)"', 1)) AS race_id
    FROM anchors WHERE as_date(split_part(tag, '/', 5)) IS NOT NULL
)
SELECT race_date, url, count(DISTINCT fetch_id) AS fetches, count(DISTINCT race_id) AS races,
       CASE WHEN fetches = 0 THEN 'missing' WHEN NOT bool_or(http_status = 200 AND body IS NOT NULL) THEN 'failed'
            WHEN races = 0 THEN 'empty' ELSE 'listed' END AS state
FROM days LEFT JOIN index_pages USING (url) LEFT JOIN listed USING (fetch_id) GROUP BY race_date, url
