-- The post-race quotes and stable-tour notes in the horse profiles.
WITH lists AS (
    SELECT horse_id, 'race' AS kind, json_extract(state, '$.quotes[*]') AS entries FROM profile_states
    UNION ALL SELECT horse_id, 'stable_tour', json_extract(state, '$.stableTourQuotes[*]') FROM profile_states
), quoted AS (
    SELECT *, CASE WHEN kind = 'race' THEN entry END AS race
    FROM (SELECT horse_id, kind, generate_subscripts(entries, 1)::INT AS quote_no, unnest(entries) AS entry FROM lists)
)
SELECT horse_id, kind, quote_no,
       coalesce(cleaned(entry ->> CASE kind WHEN 'race' THEN 'horseStyleName' ELSE 'horseName' END), '') AS horse,
       entry ->> 'notes' AS quote, as_date(split_part(race ->> 'raceDate', 'T', 1)) AS race_date,
       (race ->> 'raceId')::BIGINT AS race_id, race ->> 'raceTitle' AS race_name,
       (race ->> 'courseUid')::BIGINT AS course_id, race ->> 'courseStyleName' AS course,
       (race ->> 'distanceFurlong')::DOUBLE AS distance_f, (race ->> 'distanceYard')::INT AS distance_y
FROM quoted
