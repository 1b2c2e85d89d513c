-- The sire, dam and damsire links in every runner's pedigree cell.
WITH cells AS (
    SELECT race_id, line_no, regexp_extract_all(markup, '(?s)"block-pedigreeInfoFullResults"><td>(.*?)</td>', 1)[1]
               AS cell,
           regexp_extract_all(cell, '(?s)<a .*?</a>') AS anchors,
           CASE WHEN regexp_replace(cell, '<[^>]*>', '', 'g') LIKE '%-%' THEN anchors
               ELSE list_prepend(NULL, anchors) END AS links
    FROM page_runner_markup
)
SELECT race_id, line_no, decoded(regexp_extract(cell, '^[^<]*')) AS colour_sex,
       as_id(split_part(links[1], '/', 4)) AS sire_id, decoded(regexp_extract(links[1], '>([^<]*)', 1)) AS sire,
       as_id(split_part(links[2], '/', 4)) AS dam_id, decoded(regexp_extract(links[2], '>([^<]*)', 1)) AS dam,
       decoded(regexp_extract_all(links[2], '<span>([^<]*)', 1)[1]) AS dam_country,
       as_id(split_part(links[3], '/', 4)) AS damsire_id, decoded(regexp_extract(links[3], '>([^<]*)', 1)) AS damsire
FROM cells
