WITH versions (feed, record_key, change_time, row_count, change_count, variant_count) AS (
    SELECT 'sage_sales_orders', order_id, last_modified, count(*), count(DISTINCT change_id),
        count(DISTINCT (customer_id, order_date, total_amount, status, ship_date, warehouse_code,
            is_deleted))
    FROM sage_sales_orders GROUP BY ALL
    UNION ALL
    SELECT 'sage_invoices', invoice_id, last_modified, count(*), count(DISTINCT change_id),
        count(DISTINCT (order_id, invoice_date, invoice_amount, tax_amount, paid_amount, payment_date,
            is_deleted))
    FROM sage_invoices GROUP BY ALL
    UNION ALL
    SELECT 'sap_sales_orders', vbeln, modified_ts, count(*), count(DISTINCT change_id),
        count(DISTINCT (kunnr, audat, netwr, wkurs, waers, bstnk, statu, is_deleted))
    FROM sap_sales_orders GROUP BY ALL
    UNION ALL
    SELECT 'sap_invoices', invnum, modified_ts, count(*), count(DISTINCT change_id),
        count(DISTINCT (vbeln, fkdat, netwr, mwsbk, kunrg, waers, is_deleted))
    FROM sap_invoices GROUP BY ALL
    UNION ALL
    SELECT 'custom_inventory', inventory_id, updated_at, count(*), count(DISTINCT change_id),
        count(DISTINCT (product_sku, warehouse_code, quantity_on_hand, quantity_reserved,
            quantity_available, unit_cost, last_updated, is_deleted))
    FROM custom_inventory GROUP BY ALL
)
SELECT *, CASE WHEN variant_count > 1 THEN 'conflict' WHEN change_count > 1 THEN 'resent'
    ELSE 'repeated' END AS kind
FROM versions
WHERE row_count > 1 AND record_key IS NOT NULL AND change_time IS NOT NULL
