WITH steps (place, step, size) AS (
    SELECT 1, 'sage_sales_orders', count(DISTINCT change_id) FROM sage_sales_orders
    UNION ALL SELECT 2, 'sage_invoices', count(DISTINCT change_id) FROM sage_invoices
    UNION ALL SELECT 3, 'sap_sales_orders', count(DISTINCT change_id) FROM sap_sales_orders
    UNION ALL SELECT 4, 'sap_invoices', count(DISTINCT change_id) FROM sap_invoices
    UNION ALL SELECT 5, 'silver_sales_orders', count(*) FROM live_orders
    UNION ALL SELECT 6, 'silver_invoices', count(*) FROM live_invoices
)
SELECT 1 AS attempt, step, if(place < 3, 'Success', 'Failed') AS status,
    if(place < 3, size, 0) AS rows_added, if(place < 3, size, 0) AS rows_visible
FROM steps WHERE place <= 3
UNION ALL
SELECT 2, step, 'Success', if(place < 3, 0, size), size FROM steps
