WITH days AS (
    SELECT job_name, start_time::DATE AS run_date, count(*) AS run_count,
        sum(rows_processed)::BIGINT AS total_rows, sum(duration_ms) AS elapsed,
        list(duration_ms::HUGEINT ORDER BY duration_ms) AS sorted
    FROM runs WHERE status = 'Success' AND end_time IS NOT NULL
    GROUP BY ALL
),
-- Positions and percentiles are kept in hundredths, so that no step is rounded.
interpolated AS (
    SELECT *, [
        sorted[place // 100 + 1] * (100 - place % 100)
            + coalesce(sorted[place // 100 + 2], 0) * (place % 100)
        FOR place IN [50 * (run_count - 1), 95 * (run_count - 1), 99 * (run_count - 1)]
    ] AS percentiles
    FROM days
)
SELECT job_name, run_date, run_count, total_rows,
    sorted[1]::DECIMAL(18,2) AS min_duration_ms, sorted[-1]::DECIMAL(18,2) AS max_duration_ms,
    (sign(elapsed) * ((200 * abs(elapsed) + run_count) // (2 * run_count)) * 0.01)::DECIMAL(18,2)
        AS avg_duration_ms,
    (percentiles[1] * 0.01)::DECIMAL(18,2) AS p50_duration_ms,
    (percentiles[2] * 0.01)::DECIMAL(18,2) AS p95_duration_ms,
    (percentiles[3] * 0.01)::DECIMAL(18,2) AS p99_duration_ms
FROM interpolated
