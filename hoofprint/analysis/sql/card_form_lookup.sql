-- Every declared runner with its horse's and trainer's runs before the card's day.
WITH declared AS (
    SELECT race_id, runner_no, race_date, horse_id, trainer_id
    FROM card_runner_records JOIN meeting_races USING (race_id)
), horses AS (
    SELECT card.race_id, runner_no, card.race_date, card.horse_id, count(past.race_id) AS prior_runs,
           count(*) FILTER (WHERE won) AS prior_wins,
           last(past.race_id ORDER BY past.race_date, off NULLS FIRST, past.race_id, line_no) AS last_race_id,
           last(pos ORDER BY past.race_date, off NULLS FIRST, past.race_id, line_no) AS last_pos,
           (card.race_date - max(past.race_date))::INT AS days_since
    FROM declared AS card LEFT JOIN runs AS past ON past.horse_id = card.horse_id AND past.race_date < card.race_date
    GROUP BY card.race_id, runner_no, card.race_date, card.horse_id
), trainers AS (
    SELECT card.race_id, runner_no, count(past.race_id) AS trainer_runs_14,
           count(*) FILTER (WHERE won) AS trainer_wins_14
    FROM declared AS card LEFT JOIN runs AS past
    ON past.trainer_id = card.trainer_id AND past.race_date BETWEEN card.race_date - 14 AND card.race_date - 1
    GROUP BY ALL
)
SELECT * FROM horses JOIN trainers USING (race_id, runner_no)
