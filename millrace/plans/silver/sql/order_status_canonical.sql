WITH states (letter, state) AS (
    VALUES ('A', 'Draft'), ('B', 'Submitted'), ('C', 'Confirmed'), ('D', 'Shipped'),
        ('E', 'Invoiced'), ('F', 'Closed')
)
SELECT source_system, order_number, o.order_status AS source_status, state AS order_status,
    state IS NOT NULL AS is_mapped
FROM live_orders o
LEFT JOIN states ON strlen(o.order_status) = length(o.order_status)
    AND lower(trim(o.order_status, ' ')) = lower(if(source_system = 'sap', letter, state))
