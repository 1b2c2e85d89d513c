-- Every landed result fetch with the keys in its url and its fault, null if it is usable.
WITH split AS (
    SELECT *, string_split(url, '/') AS parts,
           url LIKE 'https://turf.example/results/%' AND len(parts) = 8 AND as_id(parts[5]) IS NOT NULL
               AND as_date(parts[7]) IS NOT NULL AND as_id(parts[8]) IS NOT NULL AS fits,
           regexp_replace(body, '(?s)<!--.*?-->|<script.*?</script>', '', 'g') AS markup
    FROM result_pages
)
SELECT fetch_id, fetched_at, http_status, markup,
       CASE WHEN fits THEN parts[5] END AS course_id, CASE WHEN fits THEN as_date(parts[7]) END AS race_date,
       CASE WHEN fits THEN as_id(parts[8]) END AS race_id,
       CASE WHEN NOT fits THEN 'bad_url' WHEN http_status != 200 THEN 'http_error'
            WHEN regexp_matches(markup, '<main [^>]*data-analytics-race-date-time=') IS NOT TRUE THEN 'no_header'
            WHEN body NOT LIKE '%</main>%' THEN 'cut_off' END AS fault,
       decoded(regexp_extract(split_part(markup, '"rp-horseTable__mainRow"', 2), '"text-horsePosition">([^<]*)',
               1)) = 'VOI'
           AS void
FROM split
