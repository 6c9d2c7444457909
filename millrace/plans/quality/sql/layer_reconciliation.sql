WITH stage AS (
    SELECT source_system, order_date, count(DISTINCT change_id) AS stage_rows FROM order_changes GROUP BY ALL
),
silver AS (
    SELECT source_system, order_date, count(*) AS orders, sum(total_amount) AS amount
    FROM live_orders GROUP BY ALL
),
gold AS (
    SELECT source_system, order_date, count(DISTINCT order_number) AS orders, count(*) AS lines,
        sum(total_amount) AS amount
    FROM fact_sales GROUP BY ALL
)
SELECT stage.*, coalesce(silver.orders, 0) AS silver_orders, coalesce(silver.amount, 0) AS silver_amount,
    coalesce(gold.orders, 0) AS gold_orders, coalesce(gold.lines, 0) AS gold_lines,
    coalesce(gold.amount, 0) AS gold_amount, silver_orders - gold_orders AS missing_orders,
    silver_amount - gold_amount AS missing_amount
FROM stage
LEFT JOIN silver ON silver.source_system = stage.source_system
    AND silver.order_date IS NOT DISTINCT FROM stage.order_date
LEFT JOIN gold ON gold.source_system = stage.source_system AND gold.order_date = stage.order_date
