-- Every capture's faults.
WITH counts AS (
    SELECT capture_id, count(*) AS lines, count(horse_id) AS named, count(DISTINCT horse_id) AS horses,
           bool_or(won) AS has_winner, first(pos ORDER BY line_no) AS first_pos
    FROM trimmed_lines GROUP BY ALL
), faults(capture_id, fault, amount) AS (
    SELECT capture_id, 'no_header', 1 FROM counts ANTI JOIN race_headers USING (capture_id)
    UNION ALL SELECT capture_id, 'no_lines', 1 FROM race_headers ANTI JOIN counts USING (capture_id)
    UNION ALL SELECT capture_id, 'unknown_course', 1 FROM race_headers ANTI JOIN courses USING (course_id)
    UNION ALL SELECT capture_id, 'repeated_rows', count(*) - count(DISTINCT line_no) FROM runner_lines GROUP BY 1
    UNION ALL SELECT capture_id, 'repeated_horse', named - horses FROM counts
    UNION ALL SELECT capture_id, 'missing_horse', lines - named FROM counts
    UNION ALL SELECT capture_id, 'no_winner', 1 FROM counts WHERE NOT has_winner AND first_pos IS DISTINCT FROM 'VOI'
    UNION ALL SELECT capture_id, 'ran_mismatch', as_whole(trimmed(replace(ran_text, 'ran', ''))) - lines
              FROM counts JOIN race_headers USING (capture_id)
)
SELECT * FROM faults WHERE amount != 0
