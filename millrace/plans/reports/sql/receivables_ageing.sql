WITH owed AS (
    SELECT coalesce(o.customer_id, 'Unknown') AS customer_id, invoice_date, outstanding_amount,
        DATE '2026-01-01' - invoice_date AS age
    FROM live_invoices LEFT JOIN live_orders o USING (source_system, order_number)
    WHERE invoice_date IS NOT NULL AND outstanding_amount > 0
)
SELECT customer_id, count(*) AS open_invoices, sum(outstanding_amount) AS total_outstanding,
    min(invoice_date) AS oldest_invoice_date,
    coalesce(sum(outstanding_amount) FILTER (age <= 30), 0) AS age_0_30,
    coalesce(sum(outstanding_amount) FILTER (age BETWEEN 31 AND 60), 0) AS age_31_60,
    coalesce(sum(outstanding_amount) FILTER (age BETWEEN 61 AND 90), 0) AS age_61_90,
    coalesce(sum(outstanding_amount) FILTER (age > 90), 0) AS age_over_90
FROM owed
GROUP BY ALL
