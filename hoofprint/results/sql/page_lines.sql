-- The runner cells of the current pages in the shape of the archive.
SELECT page.fetch_id AS capture_id, cells.* EXCLUDE (race_id, silk_url), pedigree.* EXCLUDE (race_id, line_no)
FROM page_runner_cells AS cells JOIN page_pedigree_cells AS pedigree USING (race_id, line_no)
JOIN current_pages AS page USING (race_id)
