-- The exchange records in the files that the worklist by date needs.
SELECT * FROM exchange_prices SEMI JOIN price_file_plan USING (file_name)
