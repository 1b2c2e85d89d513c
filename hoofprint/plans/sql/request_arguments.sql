-- Each request with empty arguments as null, and its dates and years as lists; an unreadable one is null.
WITH given AS (SELECT request_id, submitted_on, nullif(COLUMNS('_arg$|^date_file$'), '') FROM job_requests)
SELECT *,
       CASE WHEN date_arg IS NOT NULL THEN string_split(date_arg, '-')
            ELSE [replace(trimmed(line), '-', '/') FOR line IN string_split(date_file, chr(10)) IF trimmed(line) != '']
       END AS date_texts,
       [try_strptime(regexp_extract(text, '^\d{4}/\d\d?/\d\d?$'), '%Y/%m/%d')::DATE FOR text IN date_texts] AS dates,
       [as_whole(text) FOR text IN string_split(year_arg, '-')] AS years
FROM given
