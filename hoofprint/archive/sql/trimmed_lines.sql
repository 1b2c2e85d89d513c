-- Every distinct runner line with trimmed cells and its place.
WITH cells AS (
    SELECT DISTINCT COLUMNS('_id$'), line_no, trimmed(COLUMNS(lambda name: name[-3:] NOT IN ('_id', '_no')))
    FROM runner_lines
)
SELECT * REPLACE (nullif(pos, '') AS pos), as_whole(pos) AS place, coalesce(place = 1, false) AS won,
       place IS NULL AND pos IS DISTINCT FROM 'DSQ' AS non_finisher
FROM cells
