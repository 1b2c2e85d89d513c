-- The table rows of each runner on every current page, and the page's list of prizes.
WITH pages AS (
    SELECT race_id, string_split(split_part(markup, '</table>', 1), '<tr class="rp-horseTable__mainRow">')[2:]
               AS pieces,
           string_split_regex(regexp_extract(markup, '(?s)"text-prizeMoney">(.*?)</div>', 1), '<span>[^<]*</span>')
               AS prizes
    FROM current_pages
)
SELECT race_id, generate_subscripts(pieces, 1)::INT AS line_no, unnest(pieces) AS markup, prizes FROM pages
