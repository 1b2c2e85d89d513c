-- Each race's going, surface and lengths per second.
SELECT race_id, nullif(going, '') AS going,
       CASE WHEN going IN ('Slow', 'Standard', 'Standard To Fast', 'Standard To Slow') THEN 'AW'
            WHEN going IN ('Fast', 'Muddy', 'Sloppy') THEN 'Dirt'
            WHEN going IN ('Firm', 'Good', 'Good To Firm', 'Good To Soft', 'Good To Yielding', 'Hard', 'Heavy',
                           'Holding', 'Soft', 'Soft To Heavy', 'Very Soft', 'Yielding', 'Yielding To Soft') THEN 'Turf'
       END AS surface,
       CASE WHEN race_type = 'Flat' THEN
                CASE WHEN regexp_matches(lower(going), 'good|firm|standard|fast|hard|slow|sloppy') THEN 6
                     WHEN regexp_matches(lower(going), 'soft|heavy|yielding|holding') THEN 5 ELSE 6 END
            WHEN race_type IS NOT NULL THEN
                CASE WHEN regexp_matches(lower(going), 'firm|standard|hard|fast|good') THEN 5
                     WHEN regexp_matches(lower(going), 'soft|heavy|yielding|slow|holding') THEN 4 ELSE 5 END
       END AS lps
FROM current_headers JOIN race_types USING (race_id)
