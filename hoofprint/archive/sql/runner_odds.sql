-- The starting price on every distinct line, and its decimal odds.
WITH prices AS (
    SELECT capture_id, line_no, nullif(trimmed(replace(sp, 'No Odds', '')), '') AS price,
           string_split(regexp_replace(price, '[FJC]', '', 'g'), '/') AS parts
    FROM trimmed_lines
)
SELECT capture_id, line_no, price AS sp,
       CASE WHEN len(parts) = 1 AND lower(parts[1]) IN ('evens', 'evs') THEN 2
            WHEN len(parts) = 2 AND as_number(parts[2]) > 0
            THEN hundredths(as_number(parts[1]) / as_number(parts[2]) + 1)
       END AS dec_odds
FROM prices
