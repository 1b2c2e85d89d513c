-- Wins against expectation for each third of the stalls.
WITH fields AS (
    SELECT race_id, count(*) AS field, count(*) FILTER (WHERE won) AS winners, list(draw) AS draws
    FROM typed_runs WHERE race_type = 'Flat' GROUP BY race_id HAVING field >= 8 AND count(draw) = field AND winners > 0
)
SELECT course_id, dist_f, (3 * len([other FOR other IN draws IF other < draw]) // field + 1)::INT AS stall_third,
       count(DISTINCT race_id) AS races, count(*) AS runs, count(*) FILTER (WHERE won) AS wins,
       sum(winners / field) AS expected_wins, wins / expected_wins AS impact
FROM typed_runs JOIN fields USING (race_id) GROUP BY 1, 2, 3
