SELECT job_id, job_name, status, start_time, end_time, rows_processed, error_message, duration_ms,
    record_count
FROM runs
