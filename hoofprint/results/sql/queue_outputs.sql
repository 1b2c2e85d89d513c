-- Each output that the valid requests name, with the request that defines it.
SELECT output_path, coalesce(max(request_id) FILTER (WHERE clean_flag), min(request_id)) AS request_id,
       count(*) AS requests, bool_or(clean_flag) AS clean
FROM request_output_plan JOIN job_requests USING (request_id) GROUP BY output_path
