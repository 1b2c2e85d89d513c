-- Every segment of the last entry of each id in the lists of each race's current statistics.
WITH newest AS (
    SELECT as_id(regexp_extract(url, 'raceId=(.*)&', 1)) AS race_id, try_cast(body AS JSON) AS document
    FROM card_stats
    WHERE http_status = 200
      AND as_date(regexp_extract(url, '^https://turf\.example/api/stats/\?raceId=\d{1,18}&date=(.*)$', 1)) IS NOT NULL
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY race_id)
), lists AS (
    SELECT race_id, 'horse' AS role, json_extract(document, '$.stats.horses[*]') AS entries FROM newest
    UNION ALL SELECT race_id, 'jockey', json_extract(document, '$.stats.jockeys[*]') FROM newest
    UNION ALL SELECT race_id, 'trainer', json_extract(document, '$.stats.trainers[*]') FROM newest
), last_entries AS (
    SELECT race_id, role, (entry ->> 'id')::BIGINT AS id, entry
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no FROM lists)
    WHERE id IS NOT NULL QUALIFY entry_no = max(entry_no) OVER (PARTITION BY race_id, role, id)
), segments(of_horse, segment, feed_key) AS (
    VALUES (true, 'course', 'course'), (true, 'distance', 'distance'), (true, 'going', 'going'),
           (false, 'last_14', 'last14Days'), (false, 'overall', 'overall'), (false, 'two_yo', 'twoYo'),
           (false, 'three_yo', 'threeYo'), (false, 'four_yo_plus', 'fourYoPlus'), (false, 'hurdle', 'hurdle'),
           (false, 'chase', 'chase'), (false, 'nhf', 'nhf')
), split AS (
    SELECT *, json_extract(entry, feed_key) AS figures,
           [as_whole(trimmed(half)) FOR half IN string_split(coalesce(nullif(figures ->> 'winsRuns', ''), '0-0'), '-')]
               AS halves
    FROM last_entries JOIN segments ON of_horse = (role = 'horse')
)
SELECT race_id, role, id, segment,
       CASE WHEN len(halves) = 2 AND list_count(halves) = 2 THEN halves[1] END AS wins,
       CASE WHEN len(halves) = 2 AND list_count(halves) = 2 THEN halves[2] END AS runs,
       (figures ->> 'strikeRate')::DOUBLE AS strike_rate, (figures ->> 'profit')::DOUBLE AS profit
FROM split
