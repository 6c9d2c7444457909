WITH moves (sku, dated, sold, shipped, purchased, received) AS (
    SELECT product_sku, order_date, quantity_ordered, 0, 0, 0 FROM fact_sales
    UNION ALL SELECT product_sku, ship_date, 0, quantity_shipped, 0, 0 FROM fact_shipment
    UNION ALL SELECT product_sku, po_date, 0, 0, quantity_ordered, quantity_received FROM fact_procurement
    UNION ALL SELECT product_sku, snapshot_date, 0, 0, 0, 0 FROM fact_inventory
),
cells AS (
    SELECT product_sku, date_trunc('month', dated)::DATE AS month, category,
        coalesce(sum(sold), 0) AS quantity_sold, coalesce(sum(shipped), 0) AS quantity_shipped,
        coalesce(sum(purchased), 0) AS quantity_purchased, coalesce(sum(received), 0) AS quantity_received
    FROM moves LEFT JOIN live_products ON product_sku = sku
    GROUP BY ALL
),
levels AS (
    SELECT p.product_sku AS pool, quantity_on_hand, snapshot_date AS since,
        lead(snapshot_date, 1, DATE '9999-12-31') OVER (
            PARTITION BY f.product_sku, warehouse_code ORDER BY snapshot_date) AS until
    FROM fact_inventory f LEFT JOIN live_products p ON p.product_sku = f.product_sku
)
SELECT cells.*, coalesce(sum(quantity_on_hand), 0) AS closing_stock
FROM cells
LEFT JOIN levels ON pool IS NOT DISTINCT FROM product_sku
    AND since <= last_day(month) AND last_day(month) < until
GROUP BY ALL
