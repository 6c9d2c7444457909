SELECT source_system, po_number, line_number, strftime(po_date, '%Y%m%d')::INT AS date_key, po_date,
    vendor_id, vendor_key IS NOT NULL AS vendor_known, coalesce(vendor_key, -1) AS vendor_key,
    product_sku, product_key IS NOT NULL AS product_known, coalesce(product_key, -1) AS product_key,
    quantity_ordered, quantity_received, unit_cost, total_amount, currency_code, status
FROM fact_procurement
LEFT JOIN dim_vendor USING (vendor_id)
LEFT JOIN dim_product USING (product_sku)
