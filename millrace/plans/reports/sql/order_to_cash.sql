WITH invoiced AS (
    SELECT source_system, order_number, count(*) AS invoices, sum(invoice_amount) AS billed,
        sum(paid_amount) AS paid, min(invoice_date) AS first_invoice, max(payment_date) AS last_payment
    FROM live_invoices GROUP BY ALL
),
shipped AS (
    SELECT s.source_system, s.order_number, count(DISTINCT shipment_number) AS shipments,
        sum(quantity_shipped::DECIMAL(38,4) * unit_price) AS sent, min(ship_date) AS first_shipment
    FROM live_shipments s
    LEFT JOIN live_lines l ON l.source_system = s.source_system AND l.order_number = s.order_number
        AND l.line_number = s.order_line_number
    GROUP BY ALL
)
SELECT source_system, order_number, order_date, total_amount AS ordered_amount,
    coalesce(invoices, 0) AS invoice_count, coalesce(billed, 0) AS invoiced_amount,
    if(source_system = 'sage', coalesce(paid, 0), NULL) AS paid_amount,
    coalesce(shipments, 0) AS shipment_count, round(coalesce(sent, 0), 4)::DECIMAL(38,4) AS shipped_amount,
    (first_shipment::DATE - order_date)::INT AS days_to_ship,
    (first_invoice - order_date)::INT AS days_to_invoice,
    (last_payment::DATE - order_date)::INT AS days_to_pay
FROM live_orders
LEFT JOIN invoiced USING (source_system, order_number)
LEFT JOIN shipped USING (source_system, order_number)
