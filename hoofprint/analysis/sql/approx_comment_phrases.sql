-- The phrases in the comments of at least one run in two hundred.
WITH phrases AS (
    SELECT DISTINCT race_id, line_no, squeezed(lower(unnest(string_split(comment_text, ',')))) AS phrase FROM runs
)
SELECT phrase, count(*) AS runs FROM phrases WHERE phrase != ''
GROUP BY phrase HAVING 200 * count(*) >= (SELECT count(*) FROM runs)
