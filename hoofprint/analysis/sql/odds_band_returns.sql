-- Wins and returns by race code and band of odds.
SELECT coalesce(race_code, 'unknown') AS race_code,
       list_max([lowest FOR lowest IN [1, 2, 3, 5, 8, 13, 21, 51] IF lowest <= dec_odds]) AS band_from,
       count(*) AS runs, count(*) FILTER (WHERE won) AS wins, sum(1 / dec_odds) AS expected_wins,
       coalesce(sum(dec_odds) FILTER (WHERE won), 0) AS sp_return, count(bsp) AS priced_runs,
       coalesce(sum(bsp) FILTER (WHERE won), 0) AS bsp_return
FROM typed_runs JOIN runner_price_match USING (race_id, line_no) WHERE dec_odds IS NOT NULL GROUP BY 1, 2
