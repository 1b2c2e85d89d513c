-- Every named run with every named record of its region and day, and how similar the two names are.
-- DuckDB compares bytes, so the letters outside ASCII are first swapped for capitals, which no name has.
WITH pairs AS (
    SELECT race_id, line_no, line_id, price.bsp, lower(trim(split_part(names.horse, '(', 1))) AS run_name,
           price.horse AS record_name,
           60 * (price.off[1:2]::INT - runs.off[1:2]::INT) + price.off[4:5]::INT - runs.off[4:5]::INT AS shift_minutes,
           regexp_replace(run_name || record_name, '[[:ascii:]]', '', 'g') AS wide
    FROM runs JOIN runner_names AS names USING (capture_id, line_no)
    JOIN exchange_price_ingest AS price USING (region, race_date)
)
SELECT *, jaro_winkler_similarity(translate(run_name, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                                  translate(record_name, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS similarity
FROM pairs WHERE run_name != '' AND record_name != '' AND abs(shift_minutes) <= 5
