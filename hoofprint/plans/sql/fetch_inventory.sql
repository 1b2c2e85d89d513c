-- How often each race or horse was fetched from each source, and its newest successful fetch.
WITH landed AS (
    SELECT 'result_pages' AS source, '/results/\d{1,18}/[^/]+/(?P<day>[^/]+)/(?P<id>\d+)' AS form, * FROM result_pages
    UNION ALL SELECT 'card_pages', '/racecards/\d{1,18}/[^/]+/(?P<day>[^/]+)/(?P<id>\d+)/', * FROM card_pages
    UNION ALL SELECT 'card_runners', '/cardrunners/(?P<id>\d+)\.json', * FROM card_runners
    UNION ALL SELECT 'card_stats', '/api/stats/\?raceId=(?P<id>\d+)&date=(?P<day>.*)', * FROM card_stats
    UNION ALL SELECT 'horse_profiles', '/profile/horse/(?P<id>\d+)/[^/]+/form', * FROM horse_profiles
), parsed AS (
    SELECT source, fetch_id, http_status, form, '^https://turf\.example' || form || '$' AS pattern,
           as_id(regexp_extract(url, replace(pattern, '?P<day>', '?:'), 1)) AS entity_id,
           as_date(regexp_extract(url, replace(pattern, '?P<id>', '?:') || '()', 1)) AS day
    FROM landed
)
SELECT source, entity_id, count(*) AS fetches, count(*) FILTER (WHERE http_status != 200) AS failures,
       max(fetch_id) FILTER (WHERE http_status = 200) AS current_fetch_id
FROM parsed WHERE entity_id IS NOT NULL AND (day IS NOT NULL OR form NOT LIKE '%<day>%') GROUP BY ALL
