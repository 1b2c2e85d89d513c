-- Every capture's header with trimmed cells, its venue after the relocation rule, its region and its off.
WITH cells AS (
    SELECT capture_id, race_id, race_date, course_id, landed_at,
           trimmed(COLUMNS(* EXCLUDE (capture_id, race_id, race_date, course_id, landed_at)))
    FROM race_headers
), moved AS (
    SELECT *, coalesce(lower(course) LIKE '%tarnwick at the mere%', false) AS relocated,
           CASE WHEN relocated THEN '255' ELSE course_id END AS venue_id,
           CASE WHEN relocated THEN 'Quillmere' ELSE nullif(course, '') END AS venue,
           nullif(regexp_extract(split_part(race_time, 'T', 2), '^[0-9][0-9]:[0-9][0-9]'), '') AS off
    FROM cells
)
SELECT moved.*, upper(courses.region_code) AS region
FROM moved LEFT JOIN courses ON courses.course_id = moved.venue_id
