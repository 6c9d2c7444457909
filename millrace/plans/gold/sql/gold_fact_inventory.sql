SELECT product_sku, warehouse_code, strftime(snapshot_date, '%Y%m%d')::INT AS date_key,
    product_key IS NOT NULL AS product_known, coalesce(product_key, -1) AS product_key,
    location_key IS NOT NULL AS location_known, coalesce(location_key, -1) AS location_key,
    quantity_on_hand, quantity_reserved, quantity_available, unit_cost, inventory_value
FROM fact_inventory
LEFT JOIN dim_product USING (product_sku)
LEFT JOIN dim_location USING (warehouse_code)
