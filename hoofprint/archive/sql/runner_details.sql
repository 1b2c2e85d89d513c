-- The typed position, number, draw, age, weight, headgear, ratings and prize on every distinct line.
SELECT capture_id, line_no, pos,
       CASE WHEN place IS NOT NULL THEN 'finished' WHEN pos = 'DSQ' THEN 'disqualified' ELSE 'non_finisher' END
           AS finish_status,
       as_whole(trim(cloth, '.')) AS num, as_whole(trim(draw, '()')) AS draw, as_whole(age) AS age,
       CASE WHEN as_whole(stones) + as_whole(pounds) IS NOT NULL THEN stones || '-' || pounds END AS wgt,
       14 * as_whole(stones) + as_whole(pounds) AS lbs,
       nullif(headgear, '') AS hg, as_whole(ofr) AS ofr, as_whole(rpr) AS rpr, as_whole(ts) AS ts,
       CASE WHEN pos IS DISTINCT FROM 'DSQ' THEN as_number(replace(replace(prize, ',', ''), '£', '')) END AS prize
FROM trimmed_lines
