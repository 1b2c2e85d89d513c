-- Each valid request with every course in its scope.
SELECT request.*, course_id
FROM request_arguments AS request JOIN request_validation USING (request_id), courses
WHERE verdict = 'ok'
  AND CASE WHEN course_arg IS NOT NULL THEN course_id = course_arg
      ELSE coalesce(region_arg, 'all') IN ('all', region_code) END
