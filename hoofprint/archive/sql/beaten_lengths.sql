-- The lengths behind the horse in front and behind the winner on every distinct line.
WITH texts AS (
    SELECT margin AS text FROM trimmed_lines UNION SELECT trim(margin_total, '[]') FROM trimmed_lines
), scale AS (
    SELECT text,
           CASE WHEN regexp_full_match(text, '\d*[¼½¾]?')
                THEN ('0' || regexp_extract(text, '\d*'))::DOUBLE
                     + coalesce(MAP {'¼': 0.25, '½': 0.5, '¾': 0.75}[text[-1]], 0)
                ELSE MAP {'lgnk': 0.4, 'nk': 0.3, 'snk': 0.2, 'hd': 0.2, 'shd': 0.1, 'sht-hd': 0.1, 'nse': 0.05,
                          'dht': 0, 'dist': 30}[text]
           END AS lengths
    FROM texts
), own AS (
    SELECT capture_id, line_no, non_finisher, near.lengths AS btn,
           CASE WHEN margin_total IS NULL THEN near.lengths ELSE far.lengths END AS total,
           margin_total IS NULL AND margin IS NOT DISTINCT FROM 'dht' AS inherits
    FROM trimmed_lines
    LEFT JOIN scale AS near ON near.text = margin
    LEFT JOIN scale AS far ON far.text = trim(margin_total, '[]')
), sourced AS (
    SELECT *, max(line_no) FILTER (WHERE NOT inherits) OVER (PARTITION BY capture_id ORDER BY line_no) AS source_no
    FROM own
)
SELECT line.capture_id, line.line_no,
       CASE WHEN NOT line.non_finisher THEN line.btn END AS btn,
       CASE WHEN line.non_finisher THEN NULL WHEN source_no IS NULL THEN 0 ELSE own.total END AS ovr_btn
FROM sourced AS line LEFT JOIN own ON own.capture_id = line.capture_id AND own.line_no = line.source_no
