-- The listed races that neither the archive nor a usable page holds.
WITH listed AS (
    SELECT race_id, min(race_date) AS race_date,
           CASE count(DISTINCT source) WHEN 2 THEN 'both' ELSE min(source) END AS listed_in
    FROM (SELECT race_id, race_date, 'date' AS source FROM worklist_by_date
          UNION ALL SELECT race_id, race_date, 'year' FROM worklist_by_year)
    GROUP BY race_id
)
SELECT race_id, listed.race_date, listed_in, count(fetch_id) AS attempts, arg_max(http_status, fetch_id) AS last_status
FROM listed ANTI JOIN race_headers USING (race_id) LEFT JOIN result_fetches USING (race_id)
GROUP BY ALL HAVING count(fetch_id) = count(fault)
