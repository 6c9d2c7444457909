WITH loads AS (
    SELECT *, date_trunc('month', extracted_at)::DATE AS load_month,
        load_month = max(load_month) OVER (PARTITION BY source_system) AS in_latest_load
    FROM order_changes
),
live AS (
    SELECT * FROM loads WHERE order_number IS NOT NULL
    QUALIFY NOT is_deleted AND 1 = row_number() OVER (
        PARTITION BY source_system, order_number, in_latest_load
        ORDER BY last_modified DESC NULLS LAST, change_id DESC)
)
SELECT source_system, order_number, customer_id AS customer_natural_key, order_date, total_amount,
    order_status, load_month
FROM live ANTI JOIN (SELECT * FROM live WHERE NOT in_latest_load) USING (source_system, order_number)
WHERE in_latest_load
