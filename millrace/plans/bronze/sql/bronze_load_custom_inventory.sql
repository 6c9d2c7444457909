SELECT DISTINCT change_id, load_no, source_system, natural_key, updated_at AS last_modified,
    is_deleted, inventory_id, product_sku, warehouse_code, quantity_on_hand, quantity_reserved,
    quantity_available, unit_cost, last_updated
FROM valid_readings JOIN watermark_loads USING (change_id)
WHERE feed = 'custom_inventory' AND load_no IS NOT NULL
