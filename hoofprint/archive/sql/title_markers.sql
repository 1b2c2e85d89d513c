-- The leftmost class and pattern marker in each race's title, with the character on each side.
SELECT race_id, title, class_text,
       nullif(regexp_extract(title, '[(\s\pZ][Cc]lass ([0-9]|[A-Ha-h])[)\s\pZ]'), '') AS class_marker,
       nullif(regexp_extract(title, '[(\s\pZ]([Gg]roup|[Gg]rade) ([0-9]|[A-Ca-c]|I*)[)\s\pZ]'), '') AS pattern_marker
FROM current_headers
