-- What differs for each horse between a capture and the one before it.
WITH pairs AS (
    SELECT race_id, capture_id, lag(capture_id) OVER (PARTITION BY race_id ORDER BY capture_id) AS previous_id
    FROM race_headers QUALIFY previous_id IS NOT NULL
), horses AS (
    SELECT capture_id AS source_id, horse_id, pos, as_whole(rpr) AS rpr FROM trimmed_lines WHERE horse_id IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY capture_id, horse_id)
), earlier AS (
    SELECT * FROM pairs JOIN horses ON source_id = previous_id
), later AS (
    SELECT * FROM pairs JOIN horses ON source_id = capture_id
)
SELECT capture_id, horse_id, race_id, previous_id,
       CASE WHEN earlier.source_id IS NULL THEN 'added' WHEN later.source_id IS NULL THEN 'removed'
            WHEN earlier.pos IS DISTINCT FROM later.pos THEN 'placing'
            WHEN earlier.rpr IS DISTINCT FROM later.rpr THEN 'rating' END AS change,
       earlier.pos AS old_pos, later.pos AS new_pos, earlier.rpr AS old_rpr, later.rpr AS new_rpr
FROM earlier FULL JOIN later USING (race_id, capture_id, previous_id, horse_id)
WHERE change IS NOT NULL
