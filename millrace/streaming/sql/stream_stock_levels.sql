SELECT product_sku, warehouse_code, inventory_id, last_updated, quantity_on_hand, quantity_reserved,
    quantity_available, unit_cost
FROM stock_levels
