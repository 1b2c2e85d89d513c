-- Every successful fetch of a race's runners, as a list; null if the body holds no runners object.
SELECT fetch_id, as_id(regexp_extract(url, '^https://turf\.example/cardrunners/(.*)\.json$', 1)) AS race_id,
       CASE WHEN json_type(try_cast(body AS JSON), '$.runners') = 'OBJECT'
            THEN json_extract(try_cast(body AS JSON), '$.runners.*') END AS runners,
       fetch_id = max(fetch_id) OVER (PARTITION BY race_id) AS is_current
FROM card_runners WHERE http_status = 200 AND race_id IS NOT NULL
