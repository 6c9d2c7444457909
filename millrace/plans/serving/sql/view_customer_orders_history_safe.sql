-- A member's current version is the last of its two snapshots that opened one.
WITH customers AS (
    SELECT * FROM (
        SELECT * FROM (
            SELECT * FROM (SELECT *, unnest(if(extracted_at < '2025-10-01', [1, 2], [2])) AS load
                FROM party_master WHERE party_type = 'customer')
            QUALIFY NOT is_deleted AND 1 = row_number() OVER (
                PARTITION BY load, party_id ORDER BY last_modified DESC NULLS LAST, change_id DESC)
        )
        QUALIFY load = min(load) OVER (PARTITION BY party_id, address, city, postal_code, region)
    )
    QUALIFY load = max(load) OVER (PARTITION BY party_id)
),
products AS (
    SELECT * FROM (
        SELECT * FROM (
            SELECT * REPLACE (coalesce(product_name, 'Unknown') AS product_name)
            FROM (SELECT *, unnest(if(extracted_at < '2025-10-01', [1, 2], [2])) AS load
                FROM product_master)
            QUALIFY NOT is_deleted AND 1 = row_number() OVER (
                PARTITION BY load, product_sku ORDER BY last_modified DESC NULLS LAST, change_id DESC)
        )
        QUALIFY load = min(load) OVER (PARTITION BY product_sku, product_name, standard_cost, category)
    )
    QUALIFY load = max(load) OVER (PARTITION BY product_sku)
)
SELECT s.source_system, s.order_number, s.line_number, coalesce(party_name, 'Unknown') AS customer_name,
    region, segment, order_date, total_amount, order_status,
    coalesce(product_name, 'Unknown') AS product_name, quantity_ordered
FROM fact_sales s
LEFT JOIN customers c ON party_id = s.customer_id
LEFT JOIN products p ON p.product_sku = s.product_sku
