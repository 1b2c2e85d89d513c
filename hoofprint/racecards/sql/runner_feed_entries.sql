-- The runners of each race's current fetch, in source order.
SELECT race_id, generate_subscripts(runners, 1)::INT AS runner_no, unnest(runners) AS runner
FROM runner_feed_fetches WHERE is_current
