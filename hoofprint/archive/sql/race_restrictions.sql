-- Each race's age band, rating band and sex restriction.
WITH split AS (
    SELECT race_id, lower(race_name) AS name,
           [trimmed(piece) FOR piece IN string_split(trim(bands, '()'), ',')] AS pieces
    FROM current_headers JOIN race_names USING (race_id)
)
SELECT race_id,
       [piece FOR piece IN pieces IF piece LIKE '%yo%'][-1] AS age_band,
       [piece FOR piece IN pieces IF piece LIKE '%-%' AND piece NOT LIKE '%yo%'][-1] AS rating_band,
       CASE WHEN name LIKE '%colts & fillies%' THEN 'C & F'
            WHEN regexp_matches(name, 'fillies & mares|filles & mares') THEN 'F & M'
            WHEN regexp_matches(name, 'colts & geldings|colts/geldings|\(c & g\)') THEN 'C & G'
            WHEN name LIKE '%(mares & geldings)%' THEN 'M & G'
            WHEN name LIKE '%fillies%' THEN 'F'
            WHEN name LIKE '%mares%' THEN 'M'
       END AS sex_rest
FROM split
