-- Each race's newest successful card page, with the state embedded in it.
SELECT url, as_id(split_part(url, '/', 5)) AS course_id, as_date(split_part(url, '/', 7)) AS race_date,
       as_id(split_part(url, '/', 8)) AS race_id,
       json_extract(try_cast(regexp_extract(body, '(?s)id="__NEXT_DATA__"[^>]*>(.*?)</script>', 1) AS JSON),
                    '$.props.pageProps.initialState') AS state
FROM card_pages
WHERE http_status = 200 AND regexp_full_match(url, 'https://turf\.example/racecards/([^/]+/){4}')
  AND course_id IS NOT NULL AND race_date IS NOT NULL AND race_id IS NOT NULL
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY race_id)
