-- The card pages, runner feeds, statistics and profiles that are wanted but have no successful fetch.
WITH wanted(source, subject_id, path) AS (
    SELECT 'card_pages', race_id,
           '/racecards/' || venue_id || '/' || course_key || '/' || race_date || '/' || race_id || '/'
    FROM meeting_races
    UNION ALL SELECT 'card_runners', race_id, '/cardrunners/' || race_id || '.json' FROM meeting_races
    UNION ALL SELECT 'card_stats', race_id, '/api/stats/?raceId=' || race_id || '&date=' || race_date FROM meeting_races
    UNION ALL SELECT 'horse_profiles', as_id(split_part(path, '/', 4)), min(path)
              FROM (SELECT unnest(profile_paths) AS path FROM card_page_details) GROUP BY 2
), tried(source, subject_id, fetch_id, http_status) AS (
    SELECT 'card_pages', as_id(split_part(url, '/', 8)), fetch_id, http_status FROM card_pages
    UNION ALL SELECT 'card_runners', as_id(regexp_extract(url, '\d+')), fetch_id, http_status FROM card_runners
    UNION ALL SELECT 'card_stats', as_id(regexp_extract(url, '\d+')), fetch_id, http_status FROM card_stats
    UNION ALL SELECT 'horse_profiles', as_id(split_part(url, '/', 6)), fetch_id, http_status FROM horse_profiles
)
SELECT source, subject_id, 'https://turf.example' || path AS url, count(fetch_id) AS attempts,
       arg_max(http_status, fetch_id) AS last_status
FROM wanted LEFT JOIN tried USING (source, subject_id)
WHERE path IS NOT NULL AND subject_id IS NOT NULL
GROUP BY ALL HAVING count(*) FILTER (WHERE http_status = 200) = 0
