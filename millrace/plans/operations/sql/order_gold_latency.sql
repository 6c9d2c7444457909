WITH deliveries_by_start AS (
    SELECT job_name, start_time,
        min(min(end_time)) OVER (PARTITION BY job_name ORDER BY start_time DESC) AS done
    FROM runs WHERE status = 'Success' AND end_time >= start_time
    GROUP BY job_name, start_time
),
changes AS (
    SELECT DISTINCT source_system, change_id, order_number, last_modified AS change_time,
        'bronze_' || source_system || '_sales_orders' AS bronze_job,
        if(extracted_at >= (SELECT min(start_time) FROM job_log), extracted_at, NULL) AS ready
    FROM order_changes
)
SELECT source_system, change_id, order_number, change_time,
    b.done AS staged_at, s.done AS silver_at, g.done AS gold_at,
    floor((epoch_us(g.done) - epoch_us(change_time)) * 0.000001)::BIGINT AS latency_seconds,
    CASE WHEN ready IS NULL THEN 'before_log' WHEN g.done IS NULL THEN 'pending'
        WHEN change_time IS NULL THEN 'untimed' WHEN latency_seconds <= 14400 THEN 'on_time'
        ELSE 'late' END AS outcome
FROM changes
ASOF LEFT JOIN deliveries_by_start b ON b.job_name = bronze_job AND ready <= b.start_time
ASOF LEFT JOIN (FROM deliveries_by_start WHERE job_name = 'silver_sales_orders') s ON b.done <= s.start_time
ASOF LEFT JOIN (FROM deliveries_by_start WHERE job_name = 'gold_fact_sales') g ON s.done <= g.start_time
