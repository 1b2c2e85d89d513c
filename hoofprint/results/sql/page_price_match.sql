-- The archive's price match, applied to the current pages and the planned files.
-- reading page_headers as race_headers
-- reading page_lines as runner_lines
-- reading planned_price_records as exchange_prices
SELECT * FROM runner_price_match
