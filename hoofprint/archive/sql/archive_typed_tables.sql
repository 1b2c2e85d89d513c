-- One summary row per race with runs.
SELECT race_id, capture_id, race_date, region, race_type, race_class, dist_m, surface,
       count(*) AS runs, count(place) AS finishers,
       coalesce(list(horse ORDER BY line_no) FILTER (WHERE won AND horse IS NOT NULL), []) AS winners,
       sum(prize) AS prize_total, max(secs) AS slowest_secs
FROM typed_runs GROUP BY ALL
