-- The daily record of backing every favourite, and every winner of its last race, with 100 at 5% commission.
WITH selections AS (
    SELECT 'favourite' AS system_name, race_id, line_no FROM race_market_shares WHERE market_rank = 1
    UNION ALL SELECT 'last_time_winner', race_id, line_no FROM horse_form_history WHERE form LIKE '%1'
), outcomes AS (
    SELECT race_id, line_no, race_date, won, count(*) FILTER (WHERE won) OVER (PARTITION BY race_id) AS winners
    FROM runs
), races AS (
    SELECT system_name, race_date, race_id, count(*) AS backed, count(*) FILTER (WHERE won) AS landed,
           sum(CASE WHEN won THEN round(100 * bsp)::BIGINT // winners ELSE 0 END - 100) AS net
    FROM selections JOIN outcomes USING (race_id, line_no) JOIN runner_price_match USING (race_id, line_no)
    WHERE bsp > 1 GROUP BY ALL
), days AS (
    SELECT system_name, race_date, sum(backed)::BIGINT AS bets, sum(landed)::BIGINT AS wins,
           sum(greatest(net, 0) // 20)::BIGINT AS commission, sum(net - greatest(net, 0) // 20)::BIGINT AS profit
    FROM races GROUP BY ALL
), balances AS (
    SELECT *, (sum(profit) OVER (PARTITION BY system_name ORDER BY race_date))::BIGINT AS balance FROM days
)
SELECT *, greatest(max(balance) OVER (PARTITION BY system_name ORDER BY race_date), 0) - balance AS drawdown
FROM balances
