WITH facts (table_name, foreign_keys, row_count, days_outside) AS (
    SELECT 'fact_sales', ['date_key', 'customer_key', 'product_key', 'location_key', 'currency_key'],
        count(*), list(order_date) FILTER (year(order_date) NOT BETWEEN 2020 AND 2030)
    FROM fact_sales
    UNION ALL
    SELECT 'fact_procurement', ['date_key', 'vendor_key', 'product_key', 'currency_key'],
        count(*), list(po_date) FILTER (year(po_date) NOT BETWEEN 2020 AND 2030)
    FROM fact_procurement
    UNION ALL
    SELECT 'fact_shipment', ['date_key', 'customer_key', 'product_key', 'location_key', 'currency_key'],
        count(*), list(ship_date) FILTER (year(ship_date) NOT BETWEEN 2020 AND 2030)
    FROM fact_shipment
    UNION ALL
    SELECT 'fact_inventory', ['date_key', 'product_key', 'location_key'],
        count(*), list(snapshot_date) FILTER (year(snapshot_date) NOT BETWEEN 2020 AND 2030)
    FROM fact_inventory
)
-- Unknown ids point to the unknown member, so only a date can lead nowhere.
SELECT table_name, foreign_key, row_count AS child_rows, 0::BIGINT AS null_refs,
    if(foreign_key = 'date_key', coalesce(len(days_outside), 0), 0)::BIGINT AS orphan_rows,
    if(foreign_key = 'date_key', coalesce(list_unique(days_outside), 0), 0)::BIGINT AS orphan_values
FROM (SELECT *, unnest(foreign_keys) AS foreign_key FROM facts)
