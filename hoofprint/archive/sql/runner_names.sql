-- The cleaned names on every distinct line.
SELECT capture_id, line_no,
       nullif(cleaned(horse), '') || ' ' || coalesce(nullif(country, ''), '(GB)') AS horse,
       nullif(cleaned(jockey), '') AS jockey,
       nullif(cleaned(trainer), '') AS trainer,
       nullif(array_to_string([upper(part[1]) || lower(part[2:])
                               FOR part IN regexp_extract_all(replace(owner_slug, '-', ' '), '\pL+|\PL')], ''), '')
           AS owner
FROM trimmed_lines
