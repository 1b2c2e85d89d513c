-- Each valid request's scope, output folder and size.
WITH named AS (
    SELECT *, coalesce(strftime(dates[1], '%Y_%m_%d'), years[1]::VARCHAR) AS opening,
           coalesce(strftime(dates[-1], '%Y_%m_%d'), years[-1]::VARCHAR) AS closing,
           CASE WHEN course_arg IS NULL THEN 'region' ELSE 'course' END AS scope_kind,
           coalesce(course_arg, region_arg, 'all') AS scope_value, coalesce(type_arg, 'all') AS race_code
    FROM request_courses
)
SELECT request_id, scope_kind, scope_value, race_code,
       concat_ws('/', scope_kind, scope_value, race_code, concat_ws('_', opening, nullif(closing, opening)))
           AS output_path,
       CASE WHEN date_arg IS NOT NULL THEN dates[-1] - dates[1] + 1 ELSE coalesce(list_unique(dates), 0) END::INT
           AS days,
       coalesce(named.years[-1] - named.years[1] + 1, 0) AS years, count(*)::INT AS courses
FROM named GROUP BY ALL
