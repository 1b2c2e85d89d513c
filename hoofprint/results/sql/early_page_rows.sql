-- The typed page rows as of the start of 2024.
-- reading early_result_pages as result_pages
SELECT * FROM typed_page_rows
