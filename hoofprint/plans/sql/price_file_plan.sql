-- The daily exchange files that the worklist by date needs, and their landed records.
WITH days AS (
    SELECT unnest(generate_series(min(race_date) - 1, max(race_date) + 1, INTERVAL 1 DAY))::DATE AS file_date
    FROM worklist_by_date
), files AS (
    SELECT file_date, price_region, price_region || 'win' || strftime(file_date, '%d%m%Y') || '.csv' AS file_name
    FROM days, unnest(['uk', 'ire', 'usa', 'aus', 'fr', 'uae']) AS regions(price_region)
)
SELECT files.*, count(line_id) AS records FROM files LEFT JOIN exchange_prices USING (file_name) GROUP BY ALL
