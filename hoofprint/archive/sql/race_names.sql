-- Each race's title without its first kind of marker, cleaned.
SELECT race_id,
       nullif(cleaned(CASE WHEN contains(title, 'Forte Mile Guaranteed Minimum Value £60000 (Group') THEN 'Sandown Mile'
                           WHEN class_marker IS NOT NULL THEN replace(title, class_marker, '')
                           WHEN pattern_marker IS NOT NULL THEN replace(title, pattern_marker, '')
                           ELSE replace(replace(title, 'Listed Race', ''), '(Listed)', '') END), '') AS race_name
FROM title_markers
