-- Every run with all typed values of its race and its line.
SELECT run.race_id, run.line_no, run.capture_id, run.place, run.won, run.non_finisher, run.horse_id, run.jockey_id,
       run.trainer_id, run.owner_id, run.sire_id, run.dam_id, run.damsire_id,
       venue.* EXCLUDE (race_id), name.race_name, kind.race_type, kind.race_code, standing.* EXCLUDE (race_id),
       open_to.* EXCLUDE (race_id), trip.* EXCLUDE (race_id), ground.* EXCLUDE (race_id),
       details.* EXCLUDE (capture_id, line_no), people.* EXCLUDE (capture_id, line_no),
       breeding.* EXCLUDE (capture_id, line_no), odds.sp, odds.dec_odds, remarks.comment_text,
       margins.btn, margins.ovr_btn, times.secs, times.time_text
FROM runs AS run
JOIN race_venues AS venue USING (race_id)
JOIN race_names AS name USING (race_id)
JOIN race_types AS kind USING (race_id)
JOIN race_pattern_class AS standing USING (race_id)
JOIN race_restrictions AS open_to USING (race_id)
JOIN race_distances AS trip USING (race_id)
JOIN race_going_scale AS ground USING (race_id)
JOIN finishing_times AS times USING (race_id, line_no)
JOIN runner_details AS details USING (capture_id, line_no)
JOIN runner_names AS people USING (capture_id, line_no)
JOIN runner_pedigrees AS breeding USING (capture_id, line_no)
JOIN runner_odds AS odds USING (capture_id, line_no)
JOIN runner_comments AS remarks USING (capture_id, line_no)
JOIN beaten_lengths AS margins USING (capture_id, line_no)
