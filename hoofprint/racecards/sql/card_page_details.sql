-- What every sound card page says about its race.
WITH parts AS (
    SELECT *, (state ->> '$.racePage.data.race')::JSON AS race, (state ->> '$.racePage.data.runners')::JSON AS runners,
           (state ->> ('/meetings/byDate/' || race_date || '/races/byRaceId/' || race_id))::JSON AS listing,
           (race ->> 'courseStyleName') = 'Tarnwick At The Mere' AS relocated
    FROM current_card_pages
)
SELECT race_id, url AS href, CASE WHEN relocated THEN 255 ELSE course_id END AS course_id,
       CASE WHEN relocated THEN 'Quillmere' ELSE race ->> 'courseStyleName' END AS course,
       race ->> 'straightRoundJubileeCode' AS course_detail, race ->> 'startTime' AS off_time,
       listing ->> 'displayDistance' AS distance, (race ->> 'distanceFurlongs')::DOUBLE AS distance_f,
       (race ->> 'distanceYards')::INT AS distance_y, race ->> 'raceGroupDesc' AS pattern,
       (race ->> '$.totalPrizeMoney.total_prize_sterling')::DOUBLE AS prize,
       race ->> 'formattedTotalPrizeMoney' AS prize_winner,
       [(entry ->> 'position_no')::INT FOR entry IN json_extract(race, '$.prizes[*]')] AS prize_places,
       [(entry ->> 'prize_sterling')::DOUBLE FOR entry IN json_extract(race, '$.prizes[*]')] AS prize_amounts,
       [split_part(path, '#', 1) || '/form'
           FOR path IN json_extract_string(runners, '$[*].horseUrl') IF path IS NOT NULL]
           AS profile_paths
FROM parts WHERE race IS NOT NULL AND runners IS NOT NULL AND listing IS NOT NULL
