WITH on_order AS (
    SELECT product_sku, sum(greatest(
        coalesce(quantity_ordered, 0)::DECIMAL(38,4) - coalesce(quantity_received, 0), 0)) AS awaited
    FROM live_purchases
    WHERE strlen(status) = length(status) AND lower(trim(status, ' ')) IN ('submitted', 'approved')
    GROUP BY ALL
)
SELECT product_sku, warehouse_code, quantity_available, reorder_point,
    reorder_point::DECIMAL(38,4) - quantity_available AS shortfall,
    coalesce(quantity_available < minimum_stock, false) AS below_minimum,
    coalesce(awaited, 0) AS quantity_on_order
FROM stock_levels JOIN live_products USING (product_sku) LEFT JOIN on_order USING (product_sku)
WHERE quantity_available < reorder_point
