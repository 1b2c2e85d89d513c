-- Every carded runner with its profile and the statistics of its race.
SELECT runner.race_id, runner_no, runner.horse_id, name, profile IS NOT NULL AS has_profile, sex, trainer_location,
       profile, coalesce(prev_trainer_ids, []) AS prev_trainer_ids, coalesce(medical_types, []) AS medical_types,
       (SELECT count(*) FROM horse_profile_quotes WHERE horse_id = runner.horse_id AND kind = 'race')::INT AS quotes,
       course_wins, course_runs, rider.wins AS jockey_14_wins, rider.runs AS jockey_14_runs,
       yard.runs AS trainer_ovr_runs, yard.profit AS trainer_ovr_profit
FROM card_runner_records AS runner SEMI JOIN racecards_daily USING (race_id)
LEFT JOIN horse_profile_records USING (horse_id)
LEFT JOIN feed_horse_stats USING (race_id, horse_id)
LEFT JOIN feed_people_stats AS rider
ON rider.race_id = runner.race_id AND rider.person_id = jockey_id AND rider.role = 'jockey'
    AND rider.segment = 'last_14'
LEFT JOIN feed_people_stats AS yard
ON yard.race_id = runner.race_id AND yard.person_id = trainer_id AND yard.role = 'trainer' AND yard.segment = 'overall'
