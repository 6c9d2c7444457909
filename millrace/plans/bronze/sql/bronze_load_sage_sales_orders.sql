SELECT DISTINCT change_id, load_no, source_system, natural_key, last_modified, is_deleted,
    order_id, customer_id, order_date, total_amount, status, ship_date, warehouse_code
FROM sage_sales_orders JOIN watermark_loads USING (change_id)
WHERE feed = 'sage_sales_orders' AND load_no IS NOT NULL
