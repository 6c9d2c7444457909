WITH month_ends AS (
    SELECT last_day(unnest(range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))) AS month_end
),
closing AS (
    SELECT * FROM fact_inventory JOIN month_ends ON snapshot_date <= month_end
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY product_sku, warehouse_code, month_end)
)
SELECT warehouse_code, month_end, count(*) AS products,
    count(*) FILTER (last_day(snapshot_date) < month_end) AS carried_forward,
    coalesce(sum(quantity_on_hand), 0) AS quantity_on_hand,
    coalesce(sum(inventory_value), 0) AS inventory_value
FROM closing
GROUP BY ALL
