-- Each race's pattern and class.
SELECT race_id,
       CASE WHEN pattern_marker IS NOT NULL
            THEN trim('G' || pattern_marker[3:7] || upper(pattern_marker[8:-2][1]) || lower(pattern_marker[9:-2]))
            WHEN contains(title, 'Forte Mile') AND contains(title, '(Group') THEN 'Group 2'
            WHEN lower(title) LIKE '%listed race%' OR lower(title) LIKE '%(listed%' THEN 'Listed'
       END AS pattern,
       CASE WHEN trim(class_text, '()') != '' THEN trim(class_text, '()')
            WHEN class_marker IS NOT NULL THEN 'Class ' || coalesce(
                MAP {'a': '1', 'b': '2', 'c': '3', 'd': '4', 'e': '5', 'f': '6', 'g': '6', 'h': '7'}
                    [lower(class_marker[8])], class_marker[8])
            WHEN title LIKE '%(premier handicap)%' THEN 'Class 2'
            WHEN pattern IS NOT NULL THEN 'Class 1'
       END AS race_class
FROM title_markers
