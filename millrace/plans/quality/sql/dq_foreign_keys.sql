WITH children (relation, target) AS (
    SELECT 'order_customer', [customer_id] FROM live_orders
    UNION ALL SELECT 'order_warehouse', [warehouse_code] FROM live_orders WHERE source_system = 'sage'
    UNION ALL SELECT 'invoice_order', [source_system, order_number] FROM live_invoices
    UNION ALL SELECT 'line_order', [source_system, order_number] FROM live_lines
    UNION ALL SELECT 'line_product', [product_sku] FROM live_lines
    UNION ALL SELECT 'shipment_order_line', [source_system, order_number, order_line_number::VARCHAR]
    FROM live_shipments
    UNION ALL SELECT 'inventory_product', [product_sku] FROM unchecked_readings
    UNION ALL SELECT 'inventory_warehouse', [warehouse_code] FROM unchecked_readings
    UNION ALL SELECT 'purchase_vendor', [vendor_id] FROM live_purchases
    UNION ALL SELECT 'purchase_product', [product_sku] FROM live_purchases
),
parents (relation, target) AS (
    SELECT 'order_customer', [party_id] FROM live_customers
    UNION ALL SELECT unnest(['order_warehouse', 'inventory_warehouse']), [party_id] FROM live_locations
    UNION ALL SELECT unnest(['invoice_order', 'line_order']), [source_system, order_number]
    FROM live_orders
    UNION ALL SELECT unnest(['line_product', 'inventory_product', 'purchase_product']), [product_sku]
    FROM live_products
    UNION ALL SELECT 'shipment_order_line', [source_system, order_number, line_number::VARCHAR]
    FROM live_lines
    UNION ALL SELECT 'purchase_vendor', [party_id] FROM live_vendors
),
judged AS (
    SELECT c.*, list_count(c.target) < len(c.target) AS is_null,
        NOT is_null AND p.target IS NULL AS is_orphan
    FROM children c LEFT JOIN parents p ON p.relation = c.relation AND p.target = c.target
),
relations AS (
    SELECT unnest(['order_customer', 'order_warehouse', 'invoice_order', 'line_order', 'line_product',
        'shipment_order_line', 'inventory_product', 'inventory_warehouse', 'purchase_vendor',
        'purchase_product']) AS relation
)
SELECT relation, count(target) AS child_rows, count(*) FILTER (is_null) AS null_refs,
    count(*) FILTER (is_orphan) AS orphan_rows, count(DISTINCT target) FILTER (is_orphan) AS orphan_values
FROM relations LEFT JOIN judged USING (relation)
GROUP BY ALL
