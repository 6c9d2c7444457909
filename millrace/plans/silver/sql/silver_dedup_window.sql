WITH recent AS (
    SELECT * FROM order_changes
    QUALIFY last_modified >= max(last_modified) OVER (PARTITION BY source_system) - INTERVAL 720 HOURS
)
SELECT source_system, order_number, change_id, last_modified, is_deleted, customer_id, total_amount,
    order_status, count(*) OVER (PARTITION BY source_system, order_number) - 1 AS rows_dropped
FROM recent WHERE order_number IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY source_system, order_number ORDER BY last_modified DESC, change_id DESC)
