SELECT source_system, order_number, line_number,
    row_number() OVER (ORDER BY load_no, source_system, order_number, line_number) AS surrogate_key,
    load_no
FROM (
    SELECT source_system, order_number, line_number, if(min(extracted_at) < '2025-10-01', 1, 2) AS load_no
    FROM sales_order_lines
    WHERE source_system IS NOT NULL AND order_number IS NOT NULL AND line_number IS NOT NULL
    GROUP BY ALL
)
