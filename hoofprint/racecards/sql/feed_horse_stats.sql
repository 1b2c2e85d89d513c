-- The feed's course, distance and going record of each horse in each race.
SELECT race_id, id AS horse_id,
       max(wins) FILTER (WHERE segment = 'course') AS course_wins,
       max(runs) FILTER (WHERE segment = 'course') AS course_runs,
       max(wins) FILTER (WHERE segment = 'distance') AS distance_wins,
       max(runs) FILTER (WHERE segment = 'distance') AS distance_runs,
       max(wins) FILTER (WHERE segment = 'going') AS going_wins,
       max(runs) FILTER (WHERE segment = 'going') AS going_runs
FROM feed_stat_segments WHERE role = 'horse' GROUP BY ALL
