-- A verdict on every landed result fetch.
SELECT fetch_id, course_id, race_date, race_id,
       CASE WHEN fault IS NOT NULL THEN fault WHEN fetch_id NOT IN (SELECT fetch_id FROM current_pages)
           THEN 'superseded'
            WHEN void THEN 'void' ELSE 'ok' END AS verdict
FROM result_fetches
