-- The unknown exchange names and archive names whose trigrams have a Jaccard similarity of at least 0.6.
WITH known AS (
    SELECT DISTINCT lower(trim(split_part(horse, '(', 1))) AS name FROM runner_names WHERE horse IS NOT NULL
), names AS (
    SELECT name, true AS is_known FROM known
    UNION SELECT horse, false FROM exchange_price_ingest WHERE horse NOT IN (SELECT name FROM known)
), grams AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (SELECT DISTINCT name, is_known, substr(name, unnest(range(1, length(name) - 1)), 3) AS gram FROM names)
)
SELECT a.name AS exchange_name, b.name AS known_name, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM grams AS a JOIN grams AS b USING (gram) WHERE b.is_known AND NOT a.is_known
GROUP BY a.name, b.name, a.size, b.size HAVING jaccard >= 0.6
