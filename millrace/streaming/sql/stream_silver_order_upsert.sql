SELECT source_system, order_number, change_id, customer_id AS customer_natural_key, order_date,
    total_amount, order_status, last_modified,
    if(customer_id IS NULL, 50, 100)::DECIMAL(5,2) AS data_quality_score
FROM live_orders
