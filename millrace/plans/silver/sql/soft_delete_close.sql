WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_system, order_number
        ORDER BY last_modified NULLS FIRST, change_id) AS place
    FROM (SELECT DISTINCT * FROM order_changes WHERE order_number IS NOT NULL)
),
deleted AS (
    SELECT source_system, order_number, coalesce(max(place) FILTER (NOT is_deleted), 0) AS place
    FROM ranked GROUP BY source_system, order_number HAVING arg_max(is_deleted, ranked.place)
)
SELECT d.source_system, d.order_number, kept.customer_id, kept.total_amount, kept.order_status,
    kept.last_modified AS valid_from, ending.last_modified AS valid_to, false AS is_current
FROM deleted d
LEFT JOIN ranked kept USING (source_system, order_number, place)
JOIN ranked ending ON ending.source_system = d.source_system AND ending.order_number = d.order_number
    AND ending.place = d.place + 1
