WITH checked (rule_name, checked_rows, violations) AS (
    SELECT 'inventory_qty', count(*),
        count(*) FILTER (quantity_on_hand < 0 OR quantity_reserved < 0 OR quantity_available < 0)
    FROM custom_inventory
    UNION ALL SELECT 'sales_qty', count(*), count(*) FILTER (quantity < 0) FROM sales_order_lines
    UNION ALL SELECT 'sales_price', count(*), count(*) FILTER (unit_price < 0) FROM sales_order_lines
    UNION ALL SELECT 'sales_amount', count(*), count(*) FILTER (line_amount < 0) FROM sales_order_lines
    UNION ALL SELECT 'purchase_ordered', count(*), count(*) FILTER (quantity_ordered < 0)
    FROM purchase_order_lines
    UNION ALL SELECT 'purchase_received', count(*), count(*) FILTER (quantity_received < 0)
    FROM purchase_order_lines
    UNION ALL SELECT 'shipment_qty', count(*), count(*) FILTER (quantity_shipped < 0) FROM shipment_lines
    UNION ALL SELECT 'retry_count', count(*), count(*) FILTER (retry_count < 0) FROM dead_letter
    UNION ALL SELECT 'party_source', count(*),
        count(*) FILTER (source_system NOT IN ('sage', 'sap', 'custom'))
    FROM party_master
    UNION ALL SELECT 'product_source', count(*),
        count(*) FILTER (source_system NOT IN ('sage', 'sap', 'custom'))
    FROM product_master
    UNION ALL SELECT 'job_status', count(*),
        count(*) FILTER (status NOT IN ('Running', 'Success', 'Failed', 'Cancelled'))
    FROM job_log
    UNION ALL SELECT 'address_length', count(*), count(*) FILTER (length(address) > 500) FROM party_master
    UNION ALL SELECT 'product_name_length', count(*), count(*) FILTER (length(product_name) > 255)
    FROM product_master
    UNION ALL SELECT 'reference_length', count(*), count(*) FILTER (length(bstnk) > 50)
    FROM sap_sales_orders
)
SELECT * FROM checked
