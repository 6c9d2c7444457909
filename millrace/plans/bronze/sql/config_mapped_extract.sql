SELECT 'sage' AS source_system, 'sales_orders' AS source_table, change_id, order_id AS source_id,
    customer_id AS natural_key, order_date, total_amount
FROM sage_sales_orders
UNION BY NAME
SELECT 'sage' AS source_system, 'invoices' AS source_table, change_id, invoice_id AS source_id,
    order_id, invoice_date, invoice_amount AS amount
FROM sage_invoices
UNION BY NAME
SELECT 'sap' AS source_system, 'sales_orders' AS source_table, change_id, vbeln AS source_id,
    kunnr AS natural_key, audat AS order_date, netwr AS total_amount
FROM sap_sales_orders
UNION BY NAME
SELECT 'sap' AS source_system, 'invoices' AS source_table, change_id, invnum AS source_id,
    vbeln AS order_id, fkdat AS invoice_date, netwr AS amount
FROM sap_invoices
UNION BY NAME
SELECT 'custom' AS source_system, 'inventory' AS source_table, change_id, inventory_id AS source_id,
    product_sku AS natural_key, warehouse_code AS location_key, quantity_on_hand AS qty_on_hand,
    last_updated AS updated_at
FROM custom_inventory
