-- The distinct lines of current captures whose first line does not say VOI.
SELECT race_id, race_date, venue_id, region, off, line.*
FROM trimmed_lines AS line JOIN current_headers USING (capture_id)
QUALIFY first_value(pos) OVER (PARTITION BY capture_id ORDER BY line_no) IS DISTINCT FROM 'VOI'
