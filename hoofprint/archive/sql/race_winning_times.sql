-- Each race's winning time in seconds.
WITH texts AS (
    SELECT race_id, trimmed(split_part(winning_time, '(', 1)) AS stated,
           CASE WHEN stated IN ('0.00s', '0.0.00s')
                THEN trim(replace(lower(split_part(winning_time, '(', 2)), 'fast by', ''), ' )')
                ELSE stated END AS clock
    FROM current_headers
)
SELECT race_id,
       round(CASE WHEN regexp_full_match(clock, '[0-9.]+s') THEN as_number(rtrim(clock, 's'))
                  WHEN regexp_full_match(clock, '[0-9.]+m[\s\pZ]+[0-9.]+s')
                  THEN 60 * as_number(split_part(clock, 'm', 1)) + as_number(regexp_extract(clock, '([0-9.]+)s', 1))
             END, 2) AS winning_secs
FROM texts
