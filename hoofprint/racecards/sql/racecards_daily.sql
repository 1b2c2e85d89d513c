-- Every card of the day documents, with its runners in order.
WITH fields AS (
    SELECT race_id, list(horse_id ORDER BY runner_no) AS horse_ids, list(name ORDER BY runner_no) AS names,
           list(form ORDER BY runner_no) AS forms
    FROM card_runner_records GROUP BY race_id
)
SELECT race_id, listed.race_date, region, course, off_time, course_id, race_name, race_type, race_class, age_band,
       rating_band, field_size, handicap, going, surface, distance, distance_y, pattern, prize,
       coalesce(horse_ids, []) AS horse_ids, coalesce(names, []) AS names, coalesce(forms, []) AS forms
FROM meeting_races AS listed JOIN card_outcomes USING (race_id) JOIN card_page_details USING (race_id)
LEFT JOIN fields USING (race_id)
WHERE outcome = 'ok'
