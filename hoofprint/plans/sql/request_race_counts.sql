-- The archived races and runs that each valid request selects.
WITH races AS (
    SELECT race_id, header.course_id, header.race_date, race_code, count(*) AS field
    FROM runs JOIN current_headers AS header USING (race_id) JOIN race_types USING (race_id) GROUP BY ALL
), selected AS (
    SELECT request_id, races.*
    FROM request_courses JOIN races USING (course_id)
    WHERE (type_arg IS NULL OR type_arg = race_code)
      AND CASE WHEN date_arg IS NOT NULL THEN race_date BETWEEN dates[1] AND dates[-1]
               WHEN date_file IS NOT NULL THEN list_contains(dates, race_date)
               WHEN type_arg = 'jumps' THEN year(race_date - INTERVAL 4 MONTH) BETWEEN years[1] AND years[-1]
               ELSE year(race_date) BETWEEN years[1] AND years[-1] END
)
SELECT request_id, count(race_id) AS races, coalesce(sum(field), 0)::BIGINT AS runs,
       min(race_date) AS first_date, max(race_date) AS last_date
FROM request_validation LEFT JOIN selected USING (request_id) WHERE verdict = 'ok' GROUP BY ALL
