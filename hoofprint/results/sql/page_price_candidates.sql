-- The candidates of every runner on a current page, with the date of each one's daily file.
-- reading page_headers as race_headers
-- reading page_lines as runner_lines
SELECT capture_id AS fetch_id, line_no, line_id, candidate.bsp,
       try_strptime(regexp_extract(file_name, '^(?:uk|ire|usa|aus|fr|uae)win(\d{8})', 1), '%d%m%Y')::DATE AS file_date
FROM price_candidates AS candidate JOIN runs USING (race_id, line_no) JOIN exchange_prices USING (line_id)
