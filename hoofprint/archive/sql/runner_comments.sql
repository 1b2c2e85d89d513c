-- The comment on every distinct line, as one line without commas.
SELECT capture_id, line_no,
       replace(replace(replace(replace(nullif(comment_text, ''), '  ', ''), ',', ' -'), chr(10), ' '), chr(13), '')
           AS comment_text
FROM trimmed_lines
