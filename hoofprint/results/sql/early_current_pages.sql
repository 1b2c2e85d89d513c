-- Each race's current page as of the start of 2024.
-- reading early_result_pages as result_pages
SELECT * FROM current_pages
