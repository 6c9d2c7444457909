WITH both_sides AS (
    SELECT *, false AS is_after FROM early_orders
    WHERE order_date IS NOT NULL AND (total_amount < 0) IS NOT TRUE
    UNION ALL
    SELECT *, true FROM fact_orders
)
SELECT source_system, order_number,
    CASE WHEN NOT is_after THEN 'delete' WHEN count(*) OVER one_order = 1 THEN 'insert'
        WHEN count(DISTINCT (order_date, customer_id, total_amount, order_status)) OVER one_order = 2
        THEN 'update' ELSE 'keep' END AS action,
    strftime(order_date, '%Y%m%d')::INT AS date_key, customer_id, total_amount, order_status
FROM both_sides
WINDOW one_order AS (PARTITION BY source_system, order_number)
QUALIFY is_after = max(is_after) OVER one_order
