-- The result fetches made before 2024.
SELECT * FROM result_pages WHERE fetched_at < TIMESTAMP '2024-01-01'
