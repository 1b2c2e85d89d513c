-- Each output that the valid requests name, with the races that its defining request lists and the rows it holds.
WITH races AS (
    SELECT output_path, count(race_id) AS listed, count(race_id) - count(fetch_id) AS pending
    FROM queue_races LEFT JOIN current_pages USING (race_id) GROUP BY ALL
), written AS (
    SELECT output_path, count(*) AS lines, count(*) FILTER (WHERE won) AS wins, min(race_date) AS first_date,
           max(race_date) AS last_date, sum(prize) AS prize_total
    FROM queue_races JOIN typed_page_rows USING (race_id) WHERE type_arg IS NULL OR type_arg = race_code GROUP BY ALL
)
SELECT output_path, request_id, requests, coalesce(listed, 0) AS listed, coalesce(pending, 0) AS pending,
       coalesce(lines, 0) AS runs, coalesce(wins, 0) AS wins, first_date, last_date, prize_total
FROM queue_outputs LEFT JOIN races USING (output_path) LEFT JOIN written USING (output_path)
