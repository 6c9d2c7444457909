SELECT 'dim_date' AS table_name, DATE '2031-01-01' - DATE '2020-01-01' AS row_count
UNION ALL SELECT 'dim_currency', count(DISTINCT currency_code) FROM currency_mentions
UNION ALL SELECT 'dim_product', count(*) + 1 FROM live_products
UNION ALL SELECT 'dim_customer', count(*) + 1 FROM live_customers
UNION ALL SELECT 'dim_vendor', count(*) + 1 FROM live_vendors
UNION ALL SELECT 'dim_location', count(*) + 1 FROM live_locations
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'fact_procurement', count(*) FROM fact_procurement
UNION ALL SELECT 'fact_shipment', count(*) FROM fact_shipment
UNION ALL SELECT 'fact_inventory', count(*) FROM fact_inventory
