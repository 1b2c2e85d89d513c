-- The rows of the results by date with their exchange prices.
SELECT race_id, line_no, race_date, region, off, pos, horse, dec_odds, prices.* EXCLUDE (race_id, line_no)
FROM results_by_date JOIN page_price_match AS prices USING (race_id, line_no)
