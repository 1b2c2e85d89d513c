-- Every run with the prices of its first candidate.
SELECT race_id, line_no, price_line_id, price.* EXCLUDE (line_id, race_date, region, off, horse)
FROM runs
LEFT JOIN (SELECT race_id, line_no, min(line_id) AS price_line_id FROM price_candidates GROUP BY ALL)
USING (race_id, line_no)
LEFT JOIN exchange_price_ingest AS price ON line_id = price_line_id
