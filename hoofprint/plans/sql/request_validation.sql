-- Each request's first fault.
SELECT request_id,
       CASE WHEN type_arg NOT IN ('flat', 'jumps') THEN 'bad_type'
            WHEN region_arg IS NOT NULL AND course_arg IS NOT NULL THEN 'scope_conflict'
            WHEN course_arg NOT IN (SELECT course_id FROM courses) THEN 'bad_course'
            WHEN region_arg NOT IN (SELECT region_code FROM courses UNION SELECT 'all') THEN 'bad_region'
            WHEN list_count([date_file, date_arg, year_arg]) > 1 THEN 'mode_conflict'
            WHEN coalesce(date_file, date_arg, year_arg) IS NULL THEN 'no_mode'
            WHEN len(dates) = 0
                 OR len([day FOR day IN dates IF year(day) BETWEEN 1987 AND year(submitted_on)]) < len(dates)
                 OR date_arg IS NOT NULL AND (len(dates) > 2 OR dates[1] > dates[-1]) THEN 'bad_date'
            WHEN len([year FOR year IN years IF year BETWEEN 1987 AND year(submitted_on)]) < len(years)
                 OR len(years) > 2 OR years[1] > years[-1] THEN 'bad_year'
            WHEN year_arg IS NOT NULL AND type_arg IS NULL THEN 'type_required'
            ELSE 'ok'
       END AS verdict
FROM request_arguments
