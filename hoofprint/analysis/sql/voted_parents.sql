-- Each horse's sire and dam by the majority of result lines.
WITH votes(child, side, parent) AS (
    SELECT horse_id, 'sire', sire_id FROM runs UNION ALL SELECT horse_id, 'dam', dam_id FROM runs
    UNION ALL SELECT dam_id, 'sire', damsire_id FROM runs
)
SELECT child, side, parent FROM votes WHERE child != parent GROUP BY child, side, parent
QUALIFY row_number() OVER (PARTITION BY child, side ORDER BY count(*) DESC, parent) = 1
