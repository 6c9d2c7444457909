WITH receipts AS (
    SELECT source_system, po_number, line_number, min(last_modified)::DATE AS received_on
    FROM purchase_order_lines
    WHERE NOT is_deleted AND strlen(status) = length(status)
        AND lower(trim(status, ' ')) IN ('received', 'closed')
    GROUP BY ALL
)
SELECT vendor_id, currency_code, coalesce(vendor_name, 'Unknown') AS vendor_name, count(*) AS line_count,
    coalesce(sum(total_amount), 0) AS spend, count(received_on) AS received_lines,
    coalesce(sum(quantity_received) FILTER (received_on IS NOT NULL), 0)::DOUBLE
        / nullif(sum(quantity_ordered) FILTER (received_on IS NOT NULL), 0)::DOUBLE AS fill_rate,
    avg(received_on - po_date) AS avg_lead_days
FROM fact_procurement
LEFT JOIN receipts USING (source_system, po_number, line_number)
LEFT JOIN dim_vendor USING (vendor_id)
WHERE vendor_id IS NOT NULL
GROUP BY ALL
