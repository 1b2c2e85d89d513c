-- Every horse's ancestors, found by walking all paths that pass no horse twice.
WITH RECURSIVE walks(horse_id, side, ancestor_id, path) AS (
    SELECT child, side, parent, [child, parent] FROM voted_parents
    UNION ALL
    SELECT horse_id, walks.side, parent, list_append(path, parent)
    FROM walks JOIN voted_parents ON child = ancestor_id WHERE NOT list_contains(path, parent)
), shortest AS (
    SELECT * FROM walks QUALIFY len(path) = min(len(path)) OVER (PARTITION BY horse_id, ancestor_id)
)
SELECT horse_id, ancestor_id, (min(len(path)) - 1)::INT AS generations,
       CASE count(DISTINCT side) WHEN 2 THEN 'both' ELSE min(side) END AS side
FROM shortest GROUP BY horse_id, ancestor_id
