WITH line_totals AS (
    SELECT source_system, order_number, count(*) AS lines, sum(line_amount) AS amount
    FROM live_lines GROUP BY ALL
)
SELECT source_system, order_number,
    CASE WHEN change_id IS NULL THEN 'no_header' WHEN lines IS NULL THEN 'no_lines'
        WHEN total_amount IS NULL THEN 'no_total'
        WHEN total_amount <> coalesce(amount, 0) THEN 'mismatch' END AS issue,
    total_amount AS header_total, coalesce(lines, 0) AS line_count, coalesce(amount, 0) AS lines_total,
    coalesce(total_amount, 0) - lines_total AS difference
FROM live_orders FULL JOIN line_totals USING (source_system, order_number)
WHERE issue IS NOT NULL
