SELECT job_name, date_trunc('week', start_time)::DATE AS week_start,
    count(*) FILTER (status = 'Success') AS succeeded,
    count(*) FILTER (status = 'Failed') AS failed,
    count(*) FILTER (status = 'Cancelled') AS cancelled,
    count(*) - succeeded - failed - cancelled AS unfinished,
    succeeded / nullif(succeeded + failed + cancelled, 0) AS success_rate,
    succeeded * 1000 >= 995 * nullif(succeeded + failed + cancelled, 0) AS meets_target,
    first(error_message ORDER BY start_time DESC, log_id DESC) FILTER (status = 'Failed') AS last_error
FROM runs
GROUP BY job_name, week_start
