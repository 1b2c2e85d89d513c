-- Declared runners against the result of their race.
WITH card AS (
    SELECT * FROM card_runner_records SEMI JOIN runs USING (race_id) WHERE horse_id IS NOT NULL
    QUALIFY runner_no = min(runner_no) OVER (PARTITION BY race_id, horse_id)
), result AS (
    SELECT * FROM runs SEMI JOIN card_runner_records USING (race_id) WHERE horse_id IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY race_id, horse_id)
)
SELECT race_id, horse_id,
       CASE WHEN runner_no IS NULL THEN 'undeclared' WHEN line_no IS NULL AND non_runner THEN 'withdrawn'
            WHEN line_no IS NULL THEN 'missing_from_result' WHEN non_runner THEN 'ran_though_withdrawn' ELSE 'ran' END
                AS outcome,
       card.jockey_id AS card_jockey_id, result.jockey_id AS result_jockey_id,
       card.jockey_id != result.jockey_id AS jockey_changed, pos
FROM card FULL JOIN result USING (race_id, horse_id)
