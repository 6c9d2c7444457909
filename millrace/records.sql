-- Relations that the jobs' SQL statements share.
deliveries AS (
    SELECT *, source_system || '_' || source_table AS feed
    FROM (
        SELECT 'sage' AS source_system, 'sales_orders' AS source_table, change_id,
            order_id AS record_key, order_id AS natural_key, last_modified AS change_time,
            extracted_at, true AS is_valid
        FROM sage_sales_orders
        UNION ALL
        SELECT 'sage', 'invoices', change_id, invoice_id, invoice_id, last_modified, extracted_at, true
        FROM sage_invoices
        UNION ALL
        SELECT 'sap', 'sales_orders', change_id, vbeln, vbeln, modified_ts, extracted_at, true
        FROM sap_sales_orders
        UNION ALL
        SELECT 'sap', 'invoices', change_id, invnum, invnum, modified_ts, extracted_at, true
        FROM sap_invoices
        UNION ALL
        SELECT 'custom', 'inventory', change_id, inventory_id, product_sku || '_' || warehouse_code,
            updated_at, extracted_at,
            (quantity_on_hand < 0 OR quantity_reserved < 0 OR quantity_available < 0) IS NOT TRUE
        FROM custom_inventory
    )
),
erp_feeds (source_system, source_table, watermark_column) AS (
    VALUES ('sage', 'sales_orders', 'last_modified'), ('sage', 'invoices', 'last_modified'),
        ('sap', 'sales_orders', 'modified_ts'), ('sap', 'invoices', 'modified_ts'),
        ('custom', 'inventory', 'updated_at')
),
-- Each change with the watermark load that takes it, or null if it came too late for both.
watermark_loads AS (
    SELECT *, CASE WHEN extracted_at < '2025-10-01' THEN 1
        WHEN mark IS NULL OR change_time > mark THEN 2 END AS load_no
    FROM (
        SELECT DISTINCT *, max(change_time) FILTER (is_valid AND extracted_at < '2025-10-01')
            OVER (PARTITION BY feed) AS mark
        FROM deliveries
    )
),
order_changes AS (
    SELECT *, ordered_at::DATE AS order_date,
        coalesce(nullif(upper(trim(waers, ' ')), ''), 'USD') AS currency_code,
        CASE WHEN regexp_full_match(trim(wkurs, ' '), '[0-9]{1,10}(\.[0-9]{1,8})?')
            THEN nullif(try_cast(trim(wkurs, ' ') AS DECIMAL(18,8)), 0) END AS rate
    FROM (
        SELECT 'sage' AS source_system, change_id, order_id AS order_number, customer_id,
            order_date AS ordered_at, total_amount, status AS order_status, ship_date,
            warehouse_code, NULL AS wkurs, NULL AS waers, last_modified, is_deleted, extracted_at
        FROM sage_sales_orders
        UNION ALL
        SELECT 'sap', change_id, vbeln, kunnr, audat, netwr, statu, NULL, NULL, wkurs, waers,
            modified_ts, is_deleted, extracted_at
        FROM sap_sales_orders
    )
),
invoice_changes AS (
    SELECT 'sage' AS source_system, change_id, invoice_id AS invoice_number, order_id AS order_number,
        invoice_date AS invoiced_at, invoice_amount, tax_amount, paid_amount, payment_date,
        NULL AS customer_id, NULL AS currency_code, last_modified, is_deleted
    FROM sage_invoices
    UNION ALL
    SELECT 'sap', change_id, invnum, vbeln, fkdat, netwr, mwsbk, NULL, NULL, kunrg, waers,
        modified_ts, is_deleted
    FROM sap_invoices
),
valid_readings AS (
    SELECT * FROM custom_inventory
    WHERE (quantity_on_hand < 0 OR quantity_reserved < 0 OR quantity_available < 0) IS NOT TRUE
),
live_orders AS (
    SELECT * FROM order_changes WHERE order_number IS NOT NULL
    QUALIFY NOT is_deleted AND 1 = row_number() OVER (
        PARTITION BY source_system, order_number ORDER BY last_modified DESC NULLS LAST, change_id DESC)
),
early_orders AS (
    SELECT * FROM order_changes WHERE order_number IS NOT NULL AND extracted_at < '2025-10-01'
    QUALIFY NOT is_deleted AND 1 = row_number() OVER (
        PARTITION BY source_system, order_number ORDER BY last_modified DESC NULLS LAST, change_id DESC)
),
live_invoices AS (
    SELECT *, invoiced_at::DATE AS invoice_date,
        CASE WHEN source_system = 'sage'
            THEN invoice_amount::DECIMAL(38,4) - coalesce(paid_amount, 0) END AS outstanding_amount,
        CASE WHEN source_system = 'sap' THEN NULL
            WHEN paid_amount >= invoice_amount THEN 'Paid' ELSE 'Outstanding' END AS payment_status
    FROM invoice_changes WHERE invoice_number IS NOT NULL
    QUALIFY NOT is_deleted AND 1 = row_number() OVER (
        PARTITION BY source_system, invoice_number ORDER BY last_modified DESC NULLS LAST, change_id DESC)
),
live_lines AS (
    SELECT * FROM sales_order_lines
    WHERE source_system IS NOT NULL AND order_number IS NOT NULL AND line_number IS NOT NULL
    QUALIFY NOT is_deleted AND 1 = row_number() OVER (
        PARTITION BY source_system, order_number, line_number
        ORDER BY last_modified DESC NULLS LAST, change_id DESC)
),
live_shipments AS (
    SELECT * FROM shipment_lines
    WHERE source_system IS NOT NULL AND shipment_number IS NOT NULL AND line_number IS NOT NULL
    QUALIFY NOT is_deleted AND 1 = row_number() OVER (
        PARTITION BY source_system, shipment_number, line_number
        ORDER BY last_modified DESC NULLS LAST, change_id DESC)
),
live_purchases AS (
    SELECT * FROM purchase_order_lines
    WHERE source_system IS NOT NULL AND po_number IS NOT NULL AND line_number IS NOT NULL
    QUALIFY NOT is_deleted AND 1 = row_number() OVER (
        PARTITION BY source_system, po_number, line_number
        ORDER BY last_modified DESC NULLS LAST, change_id DESC)
),
live_readings AS (
    SELECT * FROM valid_readings WHERE inventory_id IS NOT NULL
    QUALIFY NOT is_deleted AND 1 = row_number() OVER (
        PARTITION BY inventory_id ORDER BY updated_at DESC NULLS LAST, change_id DESC)
),
unchecked_readings AS (
    SELECT * FROM custom_inventory WHERE inventory_id IS NOT NULL
    QUALIFY NOT is_deleted AND 1 = row_number() OVER (
        PARTITION BY inventory_id ORDER BY updated_at DESC NULLS LAST, change_id DESC)
),
live_parties AS (
    SELECT * FROM party_master WHERE party_type IS NOT NULL AND party_id IS NOT NULL
    QUALIFY NOT is_deleted AND 1 = row_number() OVER (
        PARTITION BY party_type, party_id ORDER BY last_modified DESC NULLS LAST, change_id DESC)
),
live_customers AS (SELECT * FROM live_parties WHERE party_type = 'customer'),
live_vendors AS (SELECT * FROM live_parties WHERE party_type = 'vendor'),
live_locations AS (SELECT * FROM live_parties WHERE party_type = 'location'),
live_products AS (
    SELECT * FROM product_master WHERE product_sku IS NOT NULL
    QUALIFY NOT is_deleted AND 1 = row_number() OVER (
        PARTITION BY product_sku ORDER BY last_modified DESC NULLS LAST, change_id DESC)
),
-- One change per master record and instant, with the time of the change after it.
party_timeline AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY party_type, party_id ORDER BY changed_at) AS next_at
    FROM (
        SELECT *, party_id AS natural_key, coalesce(last_modified, '1970-01-01') AS changed_at
        FROM party_master WHERE party_id IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY party_type, party_id, changed_at ORDER BY change_id DESC)
    )
),
product_timeline AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY product_sku ORDER BY changed_at) AS next_at
    FROM (
        SELECT *, product_sku AS natural_key, coalesce(last_modified, '1970-01-01') AS changed_at
        FROM product_master WHERE product_sku IS NOT NULL
        QUALIFY 1 = row_number() OVER (PARTITION BY product_sku, changed_at ORDER BY change_id DESC)
    )
),
-- The live master records as each dimension load sees them.
dimension_loads (valid_from, sees_all) AS (
    VALUES (TIMESTAMP '2025-01-01', false), (TIMESTAMP '2025-07-01', false), (TIMESTAMP '2026-01-01', true)
),
party_snapshots AS (
    SELECT * REPLACE (coalesce(party_name, 'Unknown') AS party_name), party_id AS natural_key
    FROM party_master JOIN dimension_loads ON sees_all OR extracted_at < valid_from
    WHERE party_id IS NOT NULL
    QUALIFY NOT is_deleted AND 1 = row_number() OVER (
        PARTITION BY valid_from, party_type, party_id
        ORDER BY last_modified DESC NULLS LAST, change_id DESC)
),
product_snapshots AS (
    SELECT * REPLACE (coalesce(product_name, 'Unknown') AS product_name), product_sku AS natural_key
    FROM product_master JOIN dimension_loads ON sees_all OR extracted_at < valid_from
    WHERE product_sku IS NOT NULL
    QUALIFY NOT is_deleted AND 1 = row_number() OVER (
        PARTITION BY valid_from, product_sku ORDER BY last_modified DESC NULLS LAST, change_id DESC)
),
-- The dimensions after a single load of all rows.
dim_customer AS (
    SELECT party_id AS customer_id, row_number() OVER (ORDER BY party_id) AS customer_key,
        party_name AS customer_name, region, segment
    FROM live_customers
),
dim_vendor AS (
    SELECT party_id AS vendor_id, row_number() OVER (ORDER BY party_id) AS vendor_key,
        party_name AS vendor_name
    FROM live_vendors
),
dim_location AS (
    SELECT party_id AS warehouse_code, row_number() OVER (ORDER BY party_id) AS location_key,
        party_name AS warehouse_name, region AS warehouse_region
    FROM live_locations
),
dim_product AS (
    SELECT product_sku, row_number() OVER (ORDER BY product_sku) AS product_key, product_name, category
    FROM live_products
),
currency_mentions AS (
    SELECT currency_code, extracted_at FROM order_changes
    UNION ALL
    SELECT coalesce(nullif(upper(trim(currency_code, ' ')), ''), 'USD'), extracted_at
    FROM purchase_order_lines
    UNION ALL
    SELECT 'USD', TIMESTAMP '1970-01-01'
),
newest_quotes AS (
    SELECT currency_code, rate AS newest_rate, order_date AS quoted_on
    FROM order_changes WHERE NOT is_deleted AND rate IS NOT NULL AND ordered_at < '2026-01-01'
    QUALIFY 1 = row_number() OVER (PARTITION BY currency_code ORDER BY ordered_at DESC, change_id DESC)
),
fact_orders AS (
    SELECT * FROM live_orders WHERE order_date IS NOT NULL AND (total_amount < 0) IS NOT TRUE
),
fact_sales AS (
    SELECT source_system, order_number, line_number, order_date, customer_id, product_sku,
        warehouse_code, quantity AS quantity_ordered, unit_price, line_amount AS total_amount,
        discount_amount, tax_amount, currency_code, order_status
    FROM live_lines JOIN live_orders USING (source_system, order_number)
    WHERE order_date IS NOT NULL AND (quantity < 0 OR unit_price < 0 OR line_amount < 0) IS NOT TRUE
),
fact_procurement AS (
    SELECT source_system, po_number, line_number, po_date::DATE AS po_date, vendor_id, product_sku,
        quantity_ordered, quantity_received, unit_cost, line_amount AS total_amount,
        coalesce(nullif(upper(trim(currency_code, ' ')), ''), 'USD') AS currency_code, status
    FROM live_purchases
    WHERE po_date IS NOT NULL AND (quantity_ordered < 0 OR quantity_received < 0) IS NOT TRUE
),
fact_shipment AS (
    SELECT s.source_system, s.shipment_number, s.line_number, s.ship_date::DATE AS ship_date,
        o.customer_id, s.product_sku, s.warehouse_code, s.quantity_shipped, l.unit_price,
        round(s.quantity_shipped::DECIMAL(38,4) * l.unit_price, 4)::DECIMAL(38,4) AS total_amount,
        s.carrier, s.tracking_number, coalesce(o.currency_code, 'USD') AS currency_code
    FROM live_shipments s
    LEFT JOIN live_orders o ON o.source_system = s.source_system AND o.order_number = s.order_number
    LEFT JOIN live_lines l ON l.source_system = s.source_system AND l.order_number = s.order_number
        AND l.line_number = s.order_line_number
    WHERE s.ship_date IS NOT NULL AND (s.quantity_shipped < 0) IS NOT TRUE
),
fact_inventory AS (
    SELECT *, last_updated::DATE AS snapshot_date,
        round(quantity_on_hand::DECIMAL(38,4) * unit_cost, 4)::DECIMAL(38,4) AS inventory_value
    FROM live_readings
    WHERE product_sku IS NOT NULL AND warehouse_code IS NOT NULL AND last_updated IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_sku, warehouse_code, snapshot_date ORDER BY last_updated DESC, change_id DESC)
),
-- The facts after a load of the rows extracted before October 2025.
early_facts (fact_name, source_system, document_number, line_number, product_sku, warehouse_code,
        fact_date, quantity) AS (
    SELECT 'sales', source_system, order_number, line_number, NULL, NULL, NULL, quantity
    FROM (
        SELECT * FROM sales_order_lines WHERE extracted_at < '2025-10-01' AND line_number IS NOT NULL
        QUALIFY NOT is_deleted AND 1 = row_number() OVER (
            PARTITION BY source_system, order_number, line_number
            ORDER BY last_modified DESC NULLS LAST, change_id DESC)
    )
    JOIN early_orders USING (source_system, order_number)
    WHERE order_date IS NOT NULL AND (quantity < 0 OR unit_price < 0 OR line_amount < 0) IS NOT TRUE
    UNION ALL
    SELECT 'procurement', source_system, po_number, line_number, NULL, NULL, NULL, quantity_ordered
    FROM purchase_order_lines
    WHERE extracted_at < '2025-10-01' AND source_system || po_number || line_number IS NOT NULL
    QUALIFY NOT is_deleted AND po_date IS NOT NULL
        AND (quantity_ordered < 0 OR quantity_received < 0) IS NOT TRUE AND 1 = row_number() OVER (
            PARTITION BY source_system, po_number, line_number
            ORDER BY last_modified DESC NULLS LAST, change_id DESC)
    UNION ALL
    SELECT 'shipment', source_system, shipment_number, line_number, NULL, NULL, NULL, quantity_shipped
    FROM shipment_lines
    WHERE extracted_at < '2025-10-01' AND source_system || shipment_number || line_number IS NOT NULL
    QUALIFY NOT is_deleted AND ship_date IS NOT NULL AND (quantity_shipped < 0) IS NOT TRUE
        AND 1 = row_number() OVER (
            PARTITION BY source_system, shipment_number, line_number
            ORDER BY last_modified DESC NULLS LAST, change_id DESC)
    UNION ALL
    SELECT 'inventory', NULL, NULL, NULL, product_sku, warehouse_code, last_updated::DATE, quantity_on_hand
    FROM (
        SELECT * FROM valid_readings WHERE extracted_at < '2025-10-01' AND inventory_id IS NOT NULL
        QUALIFY NOT is_deleted AND 1 = row_number() OVER (
            PARTITION BY inventory_id ORDER BY updated_at DESC NULLS LAST, change_id DESC)
    )
    WHERE product_sku IS NOT NULL AND warehouse_code IS NOT NULL AND last_updated IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_sku, warehouse_code, last_updated::DATE
        ORDER BY last_updated DESC, change_id DESC)
),
stock_levels AS (
    SELECT * FROM live_readings
    WHERE product_sku IS NOT NULL AND warehouse_code IS NOT NULL AND last_updated <= extracted_at
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_sku, warehouse_code ORDER BY last_updated DESC, change_id DESC)
),
timed_log AS (
    SELECT *, epoch_ms(date_trunc('millisecond', end_time))
        - epoch_ms(date_trunc('millisecond', start_time)) AS duration_ms
    FROM job_log
),
runs AS (
    SELECT *, count(*) OVER (PARTITION BY job_id) AS record_count FROM timed_log
    QUALIFY 1 = row_number() OVER (PARTITION BY job_id ORDER BY created_at DESC, log_id DESC)
)
