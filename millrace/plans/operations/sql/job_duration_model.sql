WITH successes AS (
    SELECT *, start_time < '2025-12-22' AS trains FROM runs
    WHERE status = 'Success' AND end_time IS NOT NULL
),
fitted AS (
    SELECT job_name, count(*) AS training_runs,
        if(min(rows_processed) = max(rows_processed), 0, regr_slope(duration_ms, rows_processed))
            AS ms_per_row,
        avg(duration_ms) - ms_per_row * avg(rows_processed) AS base_ms
    FROM successes WHERE trains GROUP BY job_name
)
SELECT job_name, training_runs, count(job_id) AS recent_runs, base_ms, ms_per_row,
    CASE WHEN sum(base_ms + ms_per_row * rows_processed) > 0
        THEN sum(duration_ms) / sum(base_ms + ms_per_row * rows_processed) END AS slowdown
FROM fitted LEFT JOIN (SELECT * FROM successes WHERE NOT trains) USING (job_name)
GROUP BY job_name, training_runs, base_ms, ms_per_row
