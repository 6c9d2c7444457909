WITH records (workflow_id, screen_id, source_system, document_number) AS (
    SELECT 'order_to_cash', 'sales_orders', source_system, order_number FROM live_orders
    UNION ALL SELECT 'order_to_cash', 'invoices', source_system, invoice_number FROM live_invoices
    UNION ALL SELECT 'order_to_cash', 'shipments', source_system, shipment_number FROM live_shipments
    UNION ALL SELECT 'procurement', 'purchase_orders', source_system, po_number FROM live_purchases
    UNION ALL SELECT 'inventory', 'inventory_levels', 'custom', product_sku FROM unchecked_readings
),
grants (role, workflow_id) AS (
    VALUES ('admin', 'order_to_cash'), ('admin', 'procurement'), ('admin', 'inventory'),
        ('sales', 'order_to_cash'), ('purchasing', 'procurement'), ('warehouse', 'inventory')
)
SELECT role, screen_id, source_system, document_number, workflow_id, count(*) AS record_count
FROM records JOIN grants USING (workflow_id)
WHERE document_number IS NOT NULL
GROUP BY ALL
