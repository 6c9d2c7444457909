WITH records (feed, change_id, record_date, amount, reference_id) AS (
    SELECT source_system || '_sales_orders', change_id, order_date, total_amount, customer_id
    FROM live_orders
    UNION ALL
    SELECT source_system || '_invoices', change_id, invoice_date, invoice_amount, order_number
    FROM live_invoices
    UNION ALL
    SELECT 'custom_inventory', change_id, last_updated::DATE, unit_cost, product_sku FROM live_readings
)
SELECT DISTINCT feed, record_key, change_id, if(extracted_at < '2025-10-01', 1, 2) AS load_no,
    change_time, record_date, amount, reference_id
FROM records JOIN deliveries USING (feed, change_id)
