SELECT o.order_number, o.source_system, o.customer_id, o.order_date, o.total_amount, o.order_status,
    o.last_modified, if(twin.order_number IS NULL, [o.source_system], ['sage', 'sap']) AS sources,
    twin.order_number IS NOT NULL AND o.total_amount IS DISTINCT FROM twin.total_amount AS totals_differ
FROM live_orders o
LEFT JOIN live_orders twin ON twin.order_number = o.order_number AND twin.source_system <> o.source_system
QUALIFY 1 = row_number() OVER (
    PARTITION BY o.order_number ORDER BY o.last_modified DESC NULLS LAST, o.source_system)
