-- Each run's share of its race's book.
WITH books AS (
    SELECT race_id, CASE WHEN count(dec_odds) = count(*) THEN sum(1 / dec_odds) END AS overround,
           list(dec_odds) AS all_odds
    FROM typed_runs GROUP BY race_id
)
SELECT race_id, line_no, dec_odds, overround, 1 / dec_odds / overround AS fair_chance,
       CASE WHEN dec_odds IS NOT NULL THEN 1 + len([other FOR other IN all_odds IF other < dec_odds]) END::INT
           AS market_rank
FROM typed_runs JOIN books USING (race_id)
