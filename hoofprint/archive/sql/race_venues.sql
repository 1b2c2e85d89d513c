-- Each race's venue, region, start time and number of runners.
SELECT race_id, race_date, venue_id AS course_id, venue AS course, region, off,
       nullif(course_detail, '') AS course_detail,
       coalesce(as_whole(trimmed(replace(ran_text, 'ran', ''))),
                (SELECT count(*) FROM trimmed_lines WHERE capture_id = header.capture_id))::INT AS ran
FROM current_headers AS header
