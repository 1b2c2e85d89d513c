-- Every run's adjusted margin and estimated time.
WITH estimates AS (
    SELECT race_id, line_no, CASE WHEN ovr_btn > 1 AND btn < 0.25 THEN btn + ovr_btn ELSE ovr_btn END AS adjusted,
           winning_secs + adjusted / lps AS exact, floor(exact / 60) AS minutes
    FROM runs JOIN beaten_lengths USING (capture_id, line_no)
    JOIN race_winning_times USING (race_id) JOIN race_going_scale USING (race_id)
)
SELECT race_id, line_no, adjusted, hundredths(exact) AS secs,
       printf('%d:%05.2f', minutes::BIGINT, exact - 60 * minutes) AS time_text
FROM estimates
