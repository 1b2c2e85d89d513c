-- The top ten jockeys, trainers and owners of every region, code and season.
WITH credited AS (
    SELECT unnest(['jockey', 'trainer', 'owner']) AS role, unnest([jockey_id, trainer_id, owner_id]) AS person_id,
           region, race_code, won, prize,
           year(CASE race_code WHEN 'jumps' THEN race_date - INTERVAL 4 MONTH ELSE race_date END)::INT AS season
    FROM typed_runs WHERE region IS NOT NULL AND race_code IS NOT NULL
), totals AS (
    SELECT role, region, race_code, season, person_id, count(*) AS runs, count(*) FILTER (WHERE won) AS wins,
           round(coalesce(sum(prize), 0), 2) AS prize
    FROM credited WHERE person_id IS NOT NULL GROUP BY ALL
)
SELECT role, region, race_code, season,
       (row_number() OVER (PARTITION BY role, region, race_code, season ORDER BY wins DESC, prize DESC, person_id))::INT
           AS rank_no,
       person_id, runs, wins, prize
FROM totals WHERE wins > 0 QUALIFY rank_no <= 10
