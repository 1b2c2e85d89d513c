-- The header cells of the current pages in the shape of the archive.
SELECT fetch_id AS capture_id, NULL::TIMESTAMP AS landed_at, * EXCLUDE (fetch_id) FROM page_header_cells
