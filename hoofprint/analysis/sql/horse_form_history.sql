-- Every run with the horse's runs on earlier days.
SELECT run.race_id, run.line_no, run.horse_id, count(past.race_id) AS prior_runs,
       (run.race_date - max(past.race_date))::INT AS last_run,
       right(string_agg(CASE WHEN past.race_id IS NULL THEN '' WHEN past.place BETWEEN 1 AND 9 THEN past.place::VARCHAR
                             WHEN past.place IS NOT NULL THEN '0' ELSE coalesce(past.pos[1], '?') END, ''
                        ORDER BY past.race_date, past.off NULLS FIRST, past.race_id, past.line_no), 6) AS form
FROM runs AS run LEFT JOIN runs AS past ON past.horse_id = run.horse_id AND past.race_date < run.race_date
WHERE run.horse_id IS NOT NULL GROUP BY run.race_id, run.line_no, run.horse_id, run.race_date
