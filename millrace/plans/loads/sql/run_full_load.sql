WITH facts (fact_name, dated, quantity, product_sku) AS (
    SELECT 'sales', order_date, quantity_ordered, product_sku FROM fact_sales
    UNION ALL SELECT 'procurement', po_date, quantity_ordered, product_sku FROM fact_procurement
    UNION ALL SELECT 'shipment', ship_date, quantity_shipped, product_sku FROM fact_shipment
    UNION ALL SELECT 'inventory', snapshot_date, quantity_on_hand, product_sku FROM fact_inventory
)
SELECT fact_name, date_trunc('month', dated)::DATE AS month, count(*) AS row_count,
    coalesce(sum(quantity), 0) AS total_quantity, count(*) - count(product_key) AS unknown_products
FROM facts LEFT JOIN dim_product USING (product_sku)
GROUP BY ALL
