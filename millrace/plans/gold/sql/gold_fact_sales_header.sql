SELECT source_system, order_number, 1 AS order_line_number,
    strftime(order_date, '%Y%m%d')::INT AS date_key, order_date,
    customer_id, customer_key IS NOT NULL AS customer_known, coalesce(customer_key, -1) AS customer_key,
    warehouse_code, location_key IS NOT NULL AS location_known, coalesce(location_key, -1) AS location_key,
    -1::BIGINT AS product_key, 1::DECIMAL(18,4) AS quantity_ordered, total_amount AS unit_price,
    total_amount, 0::DECIMAL(18,4) AS discount_amount, currency_code, order_status
FROM fact_orders
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_location USING (warehouse_code)
