WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, source, text, string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), text_lines AS MATERIALIZED (
    SELECT row_no, doc_id, source, text IS NULL AS absent, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM split
), widespread AS (
    SELECT trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM text_lines
    GROUP BY bare
    HAVING bare != '' AND count(DISTINCT [source]) >= 5
)
SELECT doc_id,
       if(absent, NULL, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (bare IS NULL), '')) AS text,
       count(*) AS n_lines,
       count(bare) AS n_removed
FROM text_lines LEFT JOIN widespread ON bare = trim(line, ' ' || chr(9) || chr(13))
GROUP BY row_no, doc_id, absent
