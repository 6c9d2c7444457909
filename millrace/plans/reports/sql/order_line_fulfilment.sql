WITH totals AS (
    SELECT l.source_system, l.order_number, l.line_number, l.product_sku, quantity AS quantity_ordered,
        coalesce(sum(s.quantity_shipped), 0) AS quantity_shipped, max(ship_date)::DATE AS last_ship_date
    FROM live_lines l
    LEFT JOIN live_shipments s ON s.source_system = l.source_system AND s.order_number = l.order_number
        AND s.order_line_number = l.line_number
    WHERE quantity > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (last_ship_date), greatest(quantity_ordered - quantity_shipped, 0) AS quantity_open,
    CASE WHEN quantity_shipped <= 0 THEN 'open' WHEN quantity_shipped < quantity_ordered THEN 'partial'
        WHEN quantity_shipped = quantity_ordered THEN 'complete' ELSE 'over' END AS fulfilment,
    last_ship_date
FROM totals
