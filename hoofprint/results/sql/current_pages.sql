-- Each race's newest usable fetch.
SELECT * FROM result_fetches WHERE fault IS NULL QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY race_id)
