-- The lengths of every current page's page-wide column lists.
WITH lists AS (
    SELECT race_id, len(regexp_extract_all(markup, '"rp-horseTable__mainRow"'))::INT AS runners,
           regexp_extract_all(markup, '<a [^>]*"link-horseName"[^>]*>') AS horses,
           regexp_extract_all(markup, '<a [^>]*"link-jockeyName"[^>]*>')[1:-1:2] AS jockeys,
           [len(horses), len(jockeys), (len(regexp_extract_all(markup, '"link-trainerName"')) + 1) // 2,
            len(regexp_extract_all(markup, '"link-silk"')),
            len(regexp_extract_all(markup, '"block-pedigreeInfoFullResults"><td>')),
            len(regexp_extract_all(markup, '__commentRow ng-cloak"><td>'))] AS sizes
    FROM current_pages
)
SELECT race_id, runners, list_min(sizes)::INT AS zipped, list_distinct(sizes) = [runners] AS aligned,
       [as_id(split_part(link, '/', 4)) FOR link IN horses[1:list_min(sizes)]] AS horse_ids,
       [as_id(split_part(link, '/', 4)) FOR link IN jockeys[1:list_min(sizes)]] AS jockey_ids
FROM lists
