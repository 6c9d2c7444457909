SELECT invoice_number AS invoice_id, o.customer_id,
    CASE WHEN paid_amount >= invoice_amount AND payment_date::DATE - invoice_date BETWEEN 0 AND 365
        THEN (payment_date::DATE - invoice_date)::INT END AS actual_days
FROM live_invoices LEFT JOIN live_orders o USING (source_system, order_number)
WHERE source_system = 'sage' AND invoice_date >= '2025-07-01'
