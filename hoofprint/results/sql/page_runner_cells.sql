-- The cells of every runner on every current page.
WITH parts AS (
    SELECT *, regexp_extract_all(regexp_extract(markup, '__pos__length">[^<]*(<span>[^<]*</span>)*'),
                                 '<span>([^<]*)', 1) AS margins,
           regexp_extract(markup, '<a [^>]*"link-horseName"[^>]*>') AS horse_link,
           regexp_extract(markup, '<a [^>]*"link-jockeyName"[^>]*>') AS jockey_link,
           regexp_extract(markup, '<a [^>]*"link-trainerName"[^>]*>') AS trainer_link,
           string_split(regexp_extract(markup, '"link-silk" href="([^"]*)"', 1), '/') AS owner_href
    FROM page_runner_markup
), found AS (
    SELECT race_id, line_no,
           regexp_extract_all(markup, '"text-horsePosition">([^<]*)', 1)[1] AS pos,
           regexp_extract_all(markup, '__pos__draw">([^<]*)', 1)[1] AS draw,
           margins[1] AS margin, margins[2] AS margin_total,
           regexp_extract_all(markup, '__saddleClothNo">([^<]*)', 1)[1] AS cloth,
           as_id(split_part(horse_link, '/', 4)) AS horse_id,
           regexp_extract_all(markup, '"link-horseName">([^<]*)', 1)[1] AS horse,
           regexp_extract_all(markup, '__horse__country">([^<]*)', 1)[1] AS country,
           regexp_extract_all(markup, '__horse__price">([^<]*)', 1)[1] AS sp,
           as_id(split_part(jockey_link, '/', 4)) AS jockey_id,
           regexp_extract_all(markup, '"link-jockeyName">([^<]*)', 1)[1] AS jockey,
           as_id(split_part(trainer_link, '/', 4)) AS trainer_id,
           regexp_extract_all(markup, '"link-trainerName">([^<]*)', 1)[1] AS trainer,
           as_id(owner_href[4]) AS owner_id, owner_href[5] AS owner_slug,
           regexp_extract_all(markup, '__silk" src="([^"]*)"', 1)[1] AS silk_url,
           regexp_extract_all(markup, '"horse-age">([^<]*)', 1)[1] AS age,
           regexp_extract_all(markup, 'data-ending="st">([^<]*)', 1)[1] AS stones,
           regexp_extract_all(markup, 'data-ending="lb">([^<]*)', 1)[1] AS pounds,
           regexp_extract_all(markup, '__headGear">([^<]*)', 1)[1]
               || trim(regexp_extract(markup, '__headGear">[^<]*<i></i><sup>([^<]*)', 1)) AS headgear,
           regexp_extract_all(markup, 'data-ending="OR">([^<]*)', 1)[1] AS ofr,
           regexp_extract_all(markup, 'data-ending="RPR">([^<]*)', 1)[1] AS rpr,
           regexp_extract_all(markup, 'data-ending="TS">([^<]*)', 1)[1] AS ts,
           prizes[line_no + 1] AS prize,
           regexp_extract_all(markup, '__commentRow ng-cloak"><td>([^<]*)', 1)[1] AS comment_text
    FROM parts
), texts AS (
    SELECT COLUMNS('_id$'), line_no, decoded(COLUMNS(lambda name: name[-3:] NOT IN ('_id', '_no'))) FROM found
)
SELECT race_id, line_no, pos, draw, margin, margin_total, cloth, horse_id, horse, country, sp, jockey_id, jockey,
       trainer_id, trainer, owner_id, owner_slug, silk_url, age, stones, pounds, headgear, ofr, rpr, ts, prize,
       comment_text
FROM texts
