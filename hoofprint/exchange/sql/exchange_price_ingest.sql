-- The readable exchange records, normalised.
WITH records AS (
    SELECT *, upper(regexp_extract(file_name, '^([a-z]+)win\d{8}\.csv$', 1)) AS file_region,
           try_strptime(regexp_extract(trimmed(event_dt), '^\d\d?-\d\d?-\d{4} \d\d?:\d\d?$'), '%d-%m-%Y %H:%M')
               AS event,
           cleaned(lower(split_part(selection_name, '(', 1))) AS name
    FROM exchange_prices
)
SELECT line_id, event::DATE AS race_date, CASE file_region WHEN 'UK' THEN 'GB' ELSE file_region END AS region,
       strftime(event, '%H:%M') AS off,
       nullif(CASE file_region WHEN 'AUS' THEN trim(substr(name, strpos(name, '.') + 1)) ELSE name END, '') AS horse,
       hundredths(as_number(trimmed(bsp))) AS bsp, hundredths(as_number(trimmed(ppwap))) AS wap,
       hundredths(as_number(trimmed(morningwap))) AS morning_wap,
       as_number(trimmed(ppmin)) AS pre_min, as_number(trimmed(ppmax)) AS pre_max,
       as_number(trimmed(ipmin)) AS ip_min, as_number(trimmed(ipmax)) AS ip_max,
       as_number(trimmed(morningtradedvol)) AS morning_vol, as_number(trimmed(pptradedvol)) AS pre_vol,
       as_number(trimmed(iptradedvol)) AS ip_vol
FROM records WHERE file_region != '' AND event IS NOT NULL
