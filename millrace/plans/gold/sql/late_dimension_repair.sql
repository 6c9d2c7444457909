SELECT source_system, order_number, order_date, customer_id, customer_key IS NOT NULL AS repaired,
    coalesce(customer_name, 'Unknown') AS customer_name
FROM fact_orders LEFT JOIN dim_customer USING (customer_id)
WHERE customer_id IS NOT NULL AND customer_id NOT IN (
    SELECT party_id FROM party_snapshots WHERE party_type = 'customer' AND valid_from = '2025-01-01')
