-- Each race's distance in furlongs, metres and yards.
WITH texts AS (
    SELECT race_id, region, nullif(distance, '') AS dist, replace(squeezed(distance), ' ', '') AS short,
           trim(lower(full_distance), '()') AS long
    FROM current_headers
), amounts AS (
    SELECT *,
           CASE WHEN regexp_full_match(short, '\d+m|(\d+m)?(\d+|\d*[¼½¾])f') THEN
               8 * ('0' || regexp_extract(short, '(\d+)m', 1))::DOUBLE
               + ('0' || regexp_extract(short, '(\d+)[¼½¾]?f', 1))::DOUBLE
               + CASE WHEN short LIKE '%¼%' THEN 0.25 WHEN short LIKE '%½%' THEN 0.5
                      WHEN short LIKE '%¾%' THEN 0.75 ELSE 0 END
           END AS dist_f,
           CASE WHEN regexp_full_match(long, '(\d+m|\d+f|\d+m\d+f)(\d+yds)?') THEN round_even(
               ('0' || regexp_extract(long, '(\d+)m', 1))::DOUBLE * 1609.34
               + ('0' || regexp_extract(long, '(\d+)f', 1))::DOUBLE * 201.168
               + ('0' || regexp_extract(long, '(\d+)yds', 1))::DOUBLE * 0.914, 0)
           END AS measured,
           CASE WHEN dist_f IS NOT NULL THEN coalesce(nullif(measured, 0), round_even(dist_f * 201.168, 0)) END
               AS metres
    FROM texts
)
SELECT race_id, dist, dist_f,
       CASE WHEN region IN ('GB', 'IRE', 'USA', 'CAN') THEN metres ELSE dist_f * 200 END::INT AS dist_m,
       round_even(metres * 1.0936, 0)::INT AS dist_y
FROM amounts
