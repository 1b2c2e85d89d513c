-- The families that dam links connect.
WITH RECURSIVE ties(a, b) AS (
    SELECT child, parent FROM voted_parents WHERE side = 'dam' UNION SELECT parent, child FROM voted_parents
    WHERE side = 'dam'
), horses AS (
    SELECT horse_id FROM runs WHERE horse_id IS NOT NULL UNION SELECT a FROM ties
), relatives(horse_id, relative) AS (
    SELECT horse_id, horse_id FROM horses UNION SELECT horse_id, b FROM relatives JOIN ties ON a = relative
), wins AS (
    SELECT horse_id AS relative, count(*) AS wins FROM runs WHERE won GROUP BY ALL
)
SELECT horse_id, min(relative) AS family_id, count(*) AS family_size, coalesce(sum(wins), 0)::BIGINT AS family_wins
FROM relatives LEFT JOIN wins USING (relative) GROUP BY horse_id
