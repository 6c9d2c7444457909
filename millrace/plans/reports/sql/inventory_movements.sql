SELECT product_sku, warehouse_code, snapshot_date, quantity_on_hand,
    lag(snapshot_date) OVER readings AS previous_date,
    quantity_on_hand::DECIMAL(38,4) - coalesce(lag(quantity_on_hand) OVER readings, 0) AS quantity_change,
    CASE WHEN previous_date IS NULL THEN 'opening' WHEN quantity_change > 0 THEN 'in'
        WHEN quantity_change < 0 THEN 'out' ELSE 'none' END AS movement
FROM fact_inventory WHERE quantity_on_hand IS NOT NULL
WINDOW readings AS (PARTITION BY product_sku, warehouse_code ORDER BY snapshot_date)
