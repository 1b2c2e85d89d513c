-- The state in each horse's newest successful profile page, if it describes that horse.
WITH newest AS (
    SELECT as_id(split_part(url, '/', 6)) AS horse_id,
           split_part(url, '/', 6) || '/' || split_part(url, '/', 7) AS profile,
           try_cast(regexp_replace(regexp_extract(body, 'window\.PRELOADED_STATE =(.*)', 1), ';\s*$', '') AS JSON)
               AS state
    FROM horse_profiles
    WHERE http_status = 200 AND regexp_full_match(url, 'https://turf\.example/profile/horse/\d+/[^/]+/form')
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY horse_id)
)
SELECT * FROM newest WHERE (state ->> '$.profile.horseUid')::BIGINT = horse_id
