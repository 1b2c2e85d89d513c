-- How horses fared by the movement of their exchange price.
SELECT region, year(race_date)::INT AS year,
       CASE WHEN bsp::DECIMAL(18, 2) <= 0.75 * morning_wap::DECIMAL(18, 2) THEN 'shortened'
            WHEN bsp::DECIMAL(18, 2) >= 1.25 * morning_wap::DECIMAL(18, 2) THEN 'drifted' ELSE 'steady' END AS movement,
       count(*) AS runs, count(*) FILTER (WHERE won) AS wins, sum(1 / bsp) AS expected_wins,
       count(*) FILTER (WHERE NOT won AND ip_min < 2) AS beaten_odds_on, sum(pre_vol) AS pre_vol
FROM runs JOIN runner_price_match USING (race_id, line_no) WHERE bsp > 0 AND morning_wap > 0 GROUP BY ALL
