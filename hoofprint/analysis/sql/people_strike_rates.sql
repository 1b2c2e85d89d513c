-- Each jockey's and trainer's record by segment before 2025.
WITH rides AS (
    SELECT 'jockey' AS role, jockey_id AS person_id, * FROM typed_runs
    UNION ALL SELECT 'trainer', trainer_id, * FROM typed_runs
), segmented AS (
    SELECT *, unnest(['overall', CASE WHEN race_date >= '2024-12-18' THEN 'last_14' END,
                      CASE WHEN age = 2 THEN 'two_yo' WHEN age = 3 THEN 'three_yo' WHEN age >= 4
                          THEN 'four_yo_plus' END,
                      CASE race_type WHEN 'Hurdle' THEN 'hurdle' WHEN 'Chase' THEN 'chase' WHEN 'NH Flat'
                          THEN 'nhf' END])
              AS segment
    FROM rides WHERE person_id IS NOT NULL AND race_date < '2025-01-01'
)
SELECT role, person_id, segment, count(*) AS runs, count(*) FILTER (WHERE won) AS wins,
       100 * wins / runs AS strike_rate,
       round(sum(CASE WHEN won THEN dec_odds - 1 ELSE -1 END) FILTER (WHERE dec_odds IS NOT NULL), 2) + 0 AS profit
FROM segmented WHERE segment IS NOT NULL GROUP BY role, person_id, segment
