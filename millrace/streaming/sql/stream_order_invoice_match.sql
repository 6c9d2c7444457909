SELECT DISTINCT o.source_system, o.change_id AS order_change_id, i.change_id AS invoice_change_id,
    o.order_number, o.last_modified AS shipped_at, invoice_number, i.last_modified AS invoiced_at,
    invoice_amount
FROM order_changes o
LEFT JOIN (SELECT * FROM invoice_changes WHERE NOT is_deleted) i
    ON i.source_system = o.source_system AND i.order_number = o.order_number
    AND i.last_modified BETWEEN o.last_modified AND o.last_modified + INTERVAL 336 HOURS
WHERE NOT o.is_deleted AND o.order_number IS NOT NULL AND o.last_modified IS NOT NULL
    AND order_status = if(o.source_system = 'sap', 'D', 'Shipped')
