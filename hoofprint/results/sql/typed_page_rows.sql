-- The archive's typing rules, applied to the cells of the current pages.
-- reading page_headers as race_headers
-- reading page_lines as runner_lines
SELECT *, capture_id AS fetch_id FROM typed_runs
