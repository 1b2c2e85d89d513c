-- The current pages that are newer than the archive, as captures with their number of lines.
SELECT (SELECT coalesce(max(capture_id), 0) FROM race_headers) + 1 + fetch_id AS capture_id, race_id, race_date,
       course_id, (SELECT count(*) FROM page_runner_markup WHERE race_id = page.race_id)::INT AS line_count
FROM current_pages AS page
WHERE NOT EXISTS (SELECT 1 FROM race_headers WHERE race_id = page.race_id AND landed_at >= fetched_at)
