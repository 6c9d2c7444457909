SELECT DISTINCT source_system, invoice_number, order_number, invoiced_at AS invoice_date, invoice_amount,
    tax_amount, paid_amount, payment_date, customer_id, currency_code, last_modified, is_deleted
FROM invoice_changes
WHERE invoice_number IS NOT NULL
