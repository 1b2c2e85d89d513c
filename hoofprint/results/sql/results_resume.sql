-- The output after a first run on the early pages and a second on all; finished races are not read again.
WITH written AS (
    SELECT *, 1 AS run_no FROM early_page_rows
    UNION ALL SELECT *, 2 FROM typed_page_rows ANTI JOIN early_current_pages USING (race_id)
)
SELECT race_id, line_no, run_no, fetch_id, horse, pos, rpr FROM written SEMI JOIN worklist_by_date USING (race_id)
