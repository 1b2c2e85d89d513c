-- The runner table once all captures are merged, and whether each race's first-landed capture was replaced.
SELECT race_id, line_no, capture_id, horse_id, pos, as_whole(rpr) AS rpr, capture_id != first_landed AS amended
FROM runs
JOIN (SELECT race_id, first(capture_id ORDER BY landed_at, capture_id) AS first_landed FROM race_headers GROUP BY ALL)
USING (race_id)
