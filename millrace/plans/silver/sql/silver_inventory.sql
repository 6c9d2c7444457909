SELECT inventory_id, product_sku || '_' || warehouse_code AS natural_key, product_sku, warehouse_code,
    last_updated::DATE AS snapshot_date, quantity_on_hand, quantity_reserved, quantity_available,
    unit_cost, if(natural_key IS NULL, 50, 100)::DECIMAL(5,2) AS data_quality_score
FROM live_readings
