-- The sex and the names of sire, dam and damsire on every distinct line.
SELECT capture_id, line_no,
       CASE WHEN len(words) <= 2 THEN nullif(upper(words[-1]), '') END AS sex,
       nullif(cleaned(split_part(sire, '(', 1)), '') || ' '
           || coalesce(nullif(regexp_extract(sire, '(?s)\(.*\)'), ''), '(GB)') AS sire,
       nullif(cleaned(trim(dam, '()')), '') || ' ' || coalesce(nullif(dam_country, ''), '(GB)') AS dam,
       nullif(nullif(cleaned(trim(damsire, '()')), ''), 'Damsire Unregistered') AS damsire
FROM (SELECT *, string_split(squeezed(colour_sex), ' ') AS words FROM trimmed_lines)
