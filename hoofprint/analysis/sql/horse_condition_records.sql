-- Every run with the horse's earlier runs and wins under the same conditions.
WITH starts AS (SELECT * FROM typed_runs WHERE horse_id IS NOT NULL), compared AS (
    SELECT run.race_id, run.line_no, run.horse_id, run.dist_f, run.going, past.won,
           past.course_id = run.course_id AS same_course, past.dist_f = run.dist_f AS same_distance,
           lower(past.going) = lower(run.going) AS same_going
    FROM starts AS run LEFT JOIN starts AS past ON past.horse_id = run.horse_id AND past.race_date < run.race_date
)
SELECT race_id, line_no, horse_id,
       count(*) FILTER (WHERE same_course) AS course_runs, count(*) FILTER (WHERE same_course AND won) AS course_wins,
       CASE WHEN dist_f IS NOT NULL THEN count(*) FILTER (WHERE same_distance) END AS distance_runs,
       CASE WHEN dist_f IS NOT NULL THEN count(*) FILTER (WHERE same_distance AND won) END AS distance_wins,
       CASE WHEN going IS NOT NULL THEN count(*) FILTER (WHERE same_going) END AS going_runs,
       CASE WHEN going IS NOT NULL THEN count(*) FILTER (WHERE same_going AND won) END AS going_wins
FROM compared GROUP BY race_id, line_no, horse_id, dist_f, going
