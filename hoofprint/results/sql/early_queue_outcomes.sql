-- What each output made of the pages as of the start of 2024.
-- reading early_result_pages as result_pages
SELECT * FROM queue_page_outcomes
