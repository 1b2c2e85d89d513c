-- One typed row per runner on the current page of every race in the worklist by date.
SELECT race_id, line_no, race_date, region, course, course_detail, off, race_name, race_type, race_class, pattern,
       rating_band, age_band, sex_rest, dist, dist_f, dist_m, going, surface, ran, num, pos, draw, ovr_btn, btn, horse,
       age, sex, lbs, hg, time_text, secs, dec_odds, jockey, trainer, prize, ofr, rpr, sire, dam, damsire, owner,
       comment_text
FROM typed_page_rows SEMI JOIN worklist_by_date USING (race_id)
