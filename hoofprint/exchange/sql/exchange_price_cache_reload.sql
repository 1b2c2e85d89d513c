-- One row per block of exchange records.
SELECT region, race_date, off, count(*) AS records,
       coalesce(list(horse ORDER BY line_id) FILTER (WHERE horse IS NOT NULL), []) AS horses,
       count(bsp) AS priced, first(bsp ORDER BY line_id) AS first_bsp, sum(pre_vol) AS pre_vol
FROM exchange_price_ingest GROUP BY region, race_date, off
