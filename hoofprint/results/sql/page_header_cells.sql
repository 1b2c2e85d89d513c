-- The header cells of every current page.
WITH found AS (
    SELECT race_id, fetch_id, course_id, race_date,
           regexp_extract_all(markup, '<main [^>]*data-analytics-coursename="([^"]*)"', 1)[1] AS course,
           regexp_extract_all(markup, '<main [^>]*data-analytics-race-date-time="([^"]*)"', 1)[1] AS race_time,
           regexp_extract_all(markup, '(?s)"rp-raceTimeCourseName_distanceDetail">(.*?)</span>', 1)[1] AS course_detail,
           regexp_extract_all(markup, '(?s)"rp-raceTimeCourseName__title">(.*?)</h2>', 1)[1] AS title,
           regexp_extract_all(markup, '(?s)"rp-raceTimeCourseName_class">(.*?)</span>', 1)[1] AS class_text,
           regexp_extract_all(markup, '(?s)_ratingBandAndAgesAllowed">(.*?)</span>', 1)[1] AS bands,
           regexp_extract_all(markup, '(?s)"block-distanceInd">(.*?)</span>', 1)[1] AS distance,
           regexp_extract_all(markup, '(?s)"block-fullDistanceInd">(.*?)</span>', 1)[1] AS full_distance,
           regexp_extract_all(markup, '(?s)"rp-raceTimeCourseName_condition">(.*?)</span>', 1)[1] AS going,
           regexp_extract_all(markup, '(?s)"rp-raceTimeCourseName_hurdles">(.*?)</span>', 1)[1] AS obstacles,
           regexp_extract_all(markup, '(?s)rp-raceInfo__value_black">(.*?)</span>', 1)[1] AS ran_text,
           CASE WHEN len(facts) IN (2, 3) THEN facts[-2] END AS winning_time
    FROM (SELECT *, regexp_extract_all(regexp_extract(markup, '(?s)<div class="rp-raceInfo">.*?</li>'),
                                       '(?s)<span class="rp-raceInfo__value">(.*?)</span>', 1) AS facts
          FROM current_pages)
)
SELECT race_id, fetch_id, course_id, race_date,
       decoded(regexp_replace(COLUMNS(* EXCLUDE (race_id, fetch_id, course_id, race_date)), '<[^>]*>', '', 'g'))
FROM found
