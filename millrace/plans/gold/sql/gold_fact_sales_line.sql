SELECT source_system, order_number, line_number,
    strftime(order_date, '%Y%m%d')::INT AS date_key, order_date,
    customer_id, customer_key IS NOT NULL AS customer_known, coalesce(customer_key, -1) AS customer_key,
    product_sku, product_key IS NOT NULL AS product_known, coalesce(product_key, -1) AS product_key,
    warehouse_code, location_key IS NOT NULL AS location_known, coalesce(location_key, -1) AS location_key,
    quantity_ordered, unit_price, total_amount, discount_amount, tax_amount, currency_code, order_status
FROM fact_sales
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_sku)
LEFT JOIN dim_location USING (warehouse_code)
