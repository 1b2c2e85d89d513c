-- The pairs of horses that met at least twice.
WITH entries AS (
    SELECT race_id, race_date, horse_id, coalesce(place, 1e10) AS standing FROM runs WHERE horse_id IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY race_id, horse_id)
)
SELECT a.horse_id AS horse_a, b.horse_id AS horse_b, count(*) AS meetings,
       count(*) FILTER (WHERE a.standing < b.standing) AS a_ahead,
       count(*) FILTER (WHERE a.standing > b.standing) AS b_ahead,
       count(*) FILTER (WHERE a.standing = b.standing) AS undecided, max(a.race_date) AS last_met
FROM entries AS a JOIN entries AS b ON a.race_id = b.race_id AND a.horse_id < b.horse_id
GROUP BY ALL HAVING meetings >= 2
