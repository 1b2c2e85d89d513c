-- Three requests' outputs from the early pages, of which the one for gb was then rebuilt from all pages.
WITH scopes AS (
    SELECT 'region' AS scope_kind, region_code AS scope_value, race_id
    FROM worklist_by_date JOIN courses USING (course_id) WHERE region_code IN ('gb', 'ire')
    UNION SELECT 'course', course_id, race_id FROM worklist_by_date WHERE course_id = '4403'
), versions AS (
    SELECT *, false AS rebuilt FROM early_page_rows UNION ALL SELECT *, true FROM typed_page_rows
)
SELECT scope_kind, scope_value, race_id, line_no, fetch_id, horse, pos
FROM scopes JOIN versions USING (race_id) WHERE rebuilt = (scope_value = 'gb')
