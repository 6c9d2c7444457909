WITH changes (table_name, feed, change_id, record_key, change_time, is_deleted) AS (
    SELECT 'sales_order', source_system, change_id, [order_number], last_modified, is_deleted
    FROM order_changes
    UNION
    SELECT 'invoice', source_system, change_id, [invoice_number], last_modified, is_deleted
    FROM invoice_changes
    UNION
    SELECT 'sales_order_line', '', change_id, [source_system, order_number, line_number::VARCHAR],
        last_modified, is_deleted
    FROM sales_order_lines
    UNION
    SELECT 'shipment', '', change_id, [source_system, shipment_number, line_number::VARCHAR],
        last_modified, is_deleted
    FROM shipment_lines
    UNION
    SELECT 'purchase_order_line', '', change_id, [source_system, po_number, line_number::VARCHAR],
        last_modified, is_deleted
    FROM purchase_order_lines
    UNION
    SELECT 'inventory', '', change_id, [inventory_id], updated_at, is_deleted FROM valid_readings
    UNION
    SELECT 'product', '', change_id, [product_sku], last_modified, is_deleted FROM product_master
    UNION
    SELECT party_type, '', change_id, [party_id], last_modified, is_deleted
    FROM party_master WHERE party_type IN ('customer', 'vendor', 'location')
),
ranked AS (
    SELECT *, list_count(record_key) = len(record_key) AS has_key,
        1 = row_number() OVER (PARTITION BY table_name, feed, record_key
            ORDER BY change_time DESC NULLS LAST, change_id DESC) AS is_latest
    FROM changes
),
canonical_tables AS (
    SELECT unnest(['sales_order', 'invoice', 'sales_order_line', 'shipment', 'purchase_order_line',
        'inventory', 'product', 'customer', 'vendor', 'location']) AS table_name
)
SELECT table_name, count(change_id) AS changes_read, count(*) FILTER (NOT has_key) AS rejected_rows,
    count(*) FILTER (has_key AND is_latest AND NOT is_deleted) AS current_rows,
    count(*) FILTER (has_key AND is_latest AND is_deleted) AS deleted_records
FROM canonical_tables LEFT JOIN ranked USING (table_name)
GROUP BY ALL
