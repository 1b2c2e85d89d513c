-- The best record within five minutes for each run that has none in its own block.
SELECT race_id, line_no, line_id AS price_line_id, shift_minutes, round(similarity, 9) AS similarity, bsp
FROM name_similarities AS pair ANTI JOIN price_candidates USING (race_id, line_no)
WHERE shift_minutes != 0 AND round(pair.similarity, 9) >= 0.9
QUALIFY row_number() OVER (
    PARTITION BY race_id, line_no ORDER BY abs(shift_minutes), round(pair.similarity, 9) DESC, line_id) = 1
