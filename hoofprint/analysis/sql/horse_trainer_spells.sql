-- Each horse's stretches of consecutive runs with one trainer.
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY horse_id ORDER BY race_date, off NULLS FIRST, race_id, line_no) AS turn
    FROM runs WHERE horse_id IS NOT NULL AND trainer_id IS NOT NULL
), islands AS (
    SELECT *, turn - row_number() OVER (PARTITION BY horse_id, trainer_id ORDER BY turn) AS island FROM ordered
)
SELECT horse_id, (row_number() OVER career)::INT AS spell_no, trainer_id, min(race_date) AS first_date,
       max(race_date) AS last_date, lead(min(race_date)) OVER career AS change_date, count(*) AS runs,
       count(*) FILTER (WHERE won) AS wins
FROM islands GROUP BY horse_id, trainer_id, island WINDOW career AS (PARTITION BY horse_id ORDER BY min(turn))
