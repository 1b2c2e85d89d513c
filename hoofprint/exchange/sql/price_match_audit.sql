-- The outcome of the price match by region and year.
WITH judged AS (
    SELECT coalesce(run.region, 'UNKNOWN') AS region, year(run.race_date)::INT AS year, price_line_id,
           EXISTS (SELECT 1 FROM exchange_price_ingest AS price
                   WHERE price.region = run.region AND price.race_date = run.race_date AND price.off = run.off)
                       AS has_block,
           chosen.run_name = chosen.record_name AS is_exact,
           EXISTS (SELECT 1 FROM price_candidates AS other
                   WHERE other.race_id = run.race_id AND other.line_no = run.line_no
                     AND other.similarity > chosen.similarity + 1e-9) AS has_better,
           count(price_line_id) OVER (PARTITION BY price_line_id) > 1 AS is_shared
    FROM runs AS run JOIN runner_price_match USING (race_id, line_no)
    LEFT JOIN price_candidates AS chosen
    ON chosen.race_id = run.race_id AND chosen.line_no = run.line_no AND chosen.line_id = price_line_id
)
SELECT region, year, count(*) AS runs, count(*) FILTER (WHERE NOT has_block) AS no_block,
       count(*) FILTER (WHERE has_block AND price_line_id IS NULL) AS no_name, count(price_line_id) AS matched,
       count(*) FILTER (WHERE is_exact) AS exact_name, count(*) FILTER (WHERE has_better) AS not_best,
       count(*) FILTER (WHERE is_shared) AS shared
FROM judged GROUP BY ALL
