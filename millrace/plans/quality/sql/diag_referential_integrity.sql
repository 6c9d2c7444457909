WITH orphans (table_name, foreign_key, record_count) AS (
    SELECT 'fact_sales', 'customer_key', count(*) FROM fact_sales ANTI JOIN dim_customer USING (customer_id)
    UNION ALL
    SELECT 'fact_sales', 'product_key', count(*) FROM fact_sales ANTI JOIN dim_product USING (product_sku)
    UNION ALL
    SELECT 'fact_sales', 'location_key', count(*)
    FROM fact_sales ANTI JOIN dim_location USING (warehouse_code)
    UNION ALL
    SELECT 'fact_inventory', 'date_key', count(*)
    FROM fact_inventory WHERE year(snapshot_date) NOT BETWEEN 2020 AND 2030
    UNION ALL
    SELECT 'fact_procurement', 'date_key', count(*)
    FROM fact_procurement WHERE year(po_date) NOT BETWEEN 2020 AND 2030
    UNION ALL
    SELECT 'fact_shipment', 'date_key', count(*)
    FROM fact_shipment WHERE year(ship_date) NOT BETWEEN 2020 AND 2030
)
SELECT table_name, foreign_key, 'orphaned' AS issue_type, record_count FROM orphans
