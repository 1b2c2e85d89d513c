-- Each trainer's record before every day with runners.
WITH days AS (
    SELECT trainer_id, race_date, count(*) AS starts, count(*) FILTER (WHERE won) AS firsts
    FROM runs WHERE trainer_id IS NOT NULL GROUP BY ALL
)
SELECT today.trainer_id, today.race_date, today.starts AS day_runs,
       coalesce(sum(past.starts) FILTER (WHERE past.race_date >= today.race_date - 14), 0)::BIGINT AS runs_14,
       coalesce(sum(past.firsts) FILTER (WHERE past.race_date >= today.race_date - 14), 0)::BIGINT AS wins_14,
       100 * wins_14 / nullif(runs_14, 0) AS strike_14,
       coalesce(sum(past.starts), 0)::BIGINT AS career_runs, coalesce(sum(past.firsts), 0)::BIGINT AS career_wins
FROM days AS today LEFT JOIN days AS past ON past.trainer_id = today.trainer_id AND past.race_date < today.race_date
GROUP BY today.trainer_id, today.race_date, today.starts
