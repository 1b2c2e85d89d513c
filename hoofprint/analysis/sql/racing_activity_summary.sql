-- Races, runs, horses and winning favourites, with subtotals.
WITH labelled AS (
    SELECT depth::INT AS depth, race_id, horse_id, non_finisher, won AND sp[-1] IN ('F', 'J', 'C') AS favourite_won,
           CASE WHEN depth < 1 THEN '*' ELSE coalesce(region, 'UNKNOWN') END AS region,
           CASE WHEN depth < 2 THEN '*' ELSE year(race_date)::VARCHAR END AS year,
           CASE WHEN depth < 3 THEN '*' ELSE coalesce(race_type, 'UNKNOWN') END AS race_type
    FROM typed_runs, range(4) AS depths(depth)
)
SELECT depth, region, year, race_type, count(DISTINCT race_id) AS races, count(*) AS runs,
       count(DISTINCT horse_id) AS horses, runs / races AS mean_field,
       count(*) FILTER (WHERE non_finisher) AS non_finishers,
       count(DISTINCT race_id) FILTER (WHERE favourite_won) AS favourite_wins
FROM labelled GROUP BY depth, region, year, race_type
