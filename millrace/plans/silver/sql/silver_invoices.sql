SELECT source_system, invoice_number, order_number AS order_natural_key, invoice_date, invoice_amount,
    tax_amount, paid_amount, outstanding_amount, payment_status, currency_code,
    customer_id AS customer_natural_key
FROM live_invoices
