-- The runners of British jumps races in the worklist by year.
SELECT race_id, line_no, race_date, horse_id, horse, course_id, course, pos, race_type, dist_y, going, wgt, sp,
       ovr_btn, secs, ofr, ts
FROM typed_page_rows
WHERE race_type IN ('Hurdle', 'Chase', 'NH Flat')
  AND race_id IN (SELECT race_id FROM worklist_by_year JOIN courses USING (course_id)
                  WHERE race_code = 'jumps' AND region_code = 'gb')
