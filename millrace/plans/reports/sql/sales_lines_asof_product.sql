WITH lines AS (
    SELECT source_system, order_number, line_number, ordered_at, product_sku, quantity
    FROM live_lines JOIN live_orders USING (source_system, order_number)
    WHERE ordered_at IS NOT NULL
),
versions AS (
    SELECT l.source_system, order_number, line_number, change_id AS product_change_id, product_name,
        standard_cost, list_price
    FROM lines l
    JOIN product_master p ON p.product_sku = l.product_sku
        AND (last_modified IS NULL OR last_modified <= ordered_at)
    QUALIFY NOT is_deleted AND 1 = row_number() OVER (
        PARTITION BY l.source_system, order_number, line_number
        ORDER BY last_modified DESC NULLS LAST, change_id DESC)
)
SELECT *, round(quantity::DECIMAL(38,4) * standard_cost, 4)::DECIMAL(38,4) AS line_cost
FROM lines LEFT JOIN versions USING (source_system, order_number, line_number)
