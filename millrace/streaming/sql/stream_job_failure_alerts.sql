SELECT job_name, date_trunc('hour', created_at) AS window_start,
    count(DISTINCT job_id) FILTER (status = 'Failed') AS failed_runs,
    count(DISTINCT job_id) FILTER (status = 'Success') AS successful_runs,
    min(created_at) FILTER (status = 'Failed') AS first_failure_at,
    first(error_message ORDER BY created_at DESC, log_id DESC) FILTER (status = 'Failed') AS last_error
FROM job_log
GROUP BY job_name, window_start
HAVING failed_runs > 0
