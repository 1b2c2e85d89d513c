-- What each output would make of the current pages of its races.
WITH spans AS (
    SELECT output_path, min(first_listed) - 1 AS first_file, max(last_listed) + 1 AS last_file
    FROM queue_races GROUP BY ALL
), chosen AS (
    SELECT output_path, race_id, line_no, first(bsp ORDER BY line_id) AS price
    FROM queue_races JOIN spans USING (output_path) JOIN current_pages USING (race_id)
    JOIN page_price_candidates USING (fetch_id) WHERE file_date BETWEEN first_file AND last_file GROUP BY ALL
), judged AS (
    SELECT output_path, race_id, fetch_id,
           CASE WHEN void THEN 'void' WHEN type_arg IS NULL OR type_arg = race_code THEN 'written' ELSE 'filtered' END
               AS state
    FROM queue_races JOIN current_pages USING (race_id) JOIN page_race_types USING (race_id)
), lines AS (
    SELECT race_id, 'written' AS state, count(*) AS line_count FROM typed_page_rows GROUP BY ALL
), prices AS (
    SELECT output_path, race_id, 'written' AS state, count(price) AS priced, sum(price) AS bsp_total
    FROM chosen GROUP BY ALL
)
SELECT * FROM judged LEFT JOIN lines USING (race_id, state) LEFT JOIN prices USING (output_path, race_id, state)
