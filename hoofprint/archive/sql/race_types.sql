-- Each race's type and code.
SELECT race_id,
       CASE WHEN dist_f IS NULL THEN NULL
            WHEN dist_f < 12 THEN 'Flat'
            WHEN obstacles ILIKE '%hurdle%' THEN 'Hurdle'
            WHEN obstacles ILIKE '%fence%' THEN 'Chase'
            WHEN regexp_matches(lower(race_name), ' hurdle|\(hurdle\)') THEN 'Hurdle'
            WHEN regexp_matches(lower(race_name),
                                ' chase|\(chase\)|steeplechase|steeple-chase|steeplchase|steepl-chase') THEN 'Chase'
            WHEN regexp_matches(lower(race_name), 'national hunt flat|nh flat race|mares flat race|kepak flat race|'
                                                  || 'i\.n\.h\. flat race|bumper|nhf') THEN 'NH Flat'
            ELSE 'Flat'
       END AS race_type,
       CASE WHEN race_type = 'Flat' THEN 'flat' WHEN race_type IS NOT NULL THEN 'jumps' END AS race_code
FROM current_headers JOIN race_names USING (race_id) JOIN race_distances USING (race_id)
