-- The header of each race's highest capture.
SELECT * FROM trimmed_headers QUALIFY capture_id = max(capture_id) OVER (PARTITION BY race_id)
