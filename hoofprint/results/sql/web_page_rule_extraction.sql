-- The title, language, links and advertisements of every web page.
WITH documents AS (
    SELECT page_id, regexp_replace(coalesce(html, ''), '(?s)<!--.*?-->|<script.*?</script>', '', 'g') AS markup
    FROM pages
), lists(page_id, rule, items) AS (
    SELECT page_id, 'title', [regexp_extract(markup, '(?s)<title>(.*?)</title>', 1)] FROM documents
    UNION ALL SELECT page_id, 'lang', [regexp_extract(markup, '<html lang="([^"]*)"', 1)] FROM documents
    UNION ALL SELECT page_id, 'link', regexp_extract_all(markup, '<a href="([^"]*)"', 1) FROM documents
    UNION ALL SELECT page_id, 'ad', regexp_extract_all(markup, '(?s)<div class="[^"]*ad[^"]*">(.*?)</div>', 1)
              FROM documents
)
SELECT page_id, rule, generate_subscripts(items, 1)::INT AS item_no, decoded(unnest(items)) AS value FROM lists
