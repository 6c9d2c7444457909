SELECT job_name, count(*) AS execution_count,
    (sum(duration_ms) // nullif(count(duration_ms), 0))::BIGINT AS avg_duration_ms,
    max(duration_ms) AS max_duration_ms, min(duration_ms) AS min_duration_ms, max(end_time) AS last_run
FROM timed_log
WHERE status = 'Success' AND start_time >= '2025-12-25'
GROUP BY job_name
HAVING avg_duration_ms > 5000
ORDER BY avg_duration_ms DESC
