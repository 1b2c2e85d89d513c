-- The ancestors within five generations on both sides.
WITH RECURSIVE walks(horse_id, side, ancestor_id, generation) AS (
    SELECT child, side, parent, 1 FROM voted_parents
    UNION ALL
    SELECT horse_id, walks.side, parent, generation + 1 FROM walks JOIN voted_parents ON child = ancestor_id
    WHERE generation < 5
)
SELECT horse_id, ancestor_id, min(generation) FILTER (WHERE side = 'sire') AS sire_generation,
       min(generation) FILTER (WHERE side = 'dam') AS dam_generation,
       (count(*) FILTER (WHERE side = 'sire'))::INT AS sire_paths,
       (count(*) FILTER (WHERE side = 'dam'))::INT AS dam_paths
FROM walks WHERE horse_id != ancestor_id GROUP BY ALL HAVING count(DISTINCT side) = 2
