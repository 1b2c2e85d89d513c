-- Every timed run against its standard time.
WITH races AS (
    SELECT DISTINCT race_id, race_date, course_id, dist_f, race_type, winning_secs
    FROM typed_runs JOIN race_winning_times USING (race_id)
    WHERE dist_f > 0 AND race_type IS NOT NULL AND winning_secs > 0
), standards AS (
    SELECT *, median(winning_secs) OVER track AS standard_secs FROM races
    WINDOW track AS (PARTITION BY course_id, dist_f, race_type) QUALIFY count(*) OVER track >= 3
), allowances AS (
    SELECT race_id, standard_secs,
           median(winning_secs / standard_secs) OVER (PARTITION BY course_id, race_date) AS allowance
    FROM standards
)
SELECT race_id, line_no, standard_secs, allowance, 100 * standard_secs * allowance / secs AS figure
FROM finishing_times JOIN allowances USING (race_id) WHERE secs > 0
