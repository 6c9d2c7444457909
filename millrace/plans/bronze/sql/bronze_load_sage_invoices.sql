SELECT DISTINCT change_id, load_no, source_system, natural_key, last_modified, is_deleted,
    invoice_id, order_id, invoice_date, invoice_amount, tax_amount, paid_amount, payment_date
FROM sage_invoices JOIN watermark_loads USING (change_id)
WHERE feed = 'sage_invoices' AND load_no IS NOT NULL
