WITH fields (feed, key_field, time_field, amount_field) AS (
    VALUES ('sage_sales_orders', 'order_id', 'last_modified', 'total_amount'),
        ('sage_invoices', 'invoice_id', 'last_modified', 'invoice_amount'),
        ('sap_sales_orders', 'vbeln', 'modified_ts', 'netwr'),
        ('sap_invoices', 'invnum', 'modified_ts', 'netwr'),
        ('custom_inventory', 'inventory_id', 'updated_at', 'unit_cost')
),
parsed AS (
    SELECT *, if(json_valid(payload), payload, NULL) AS document,
        json_extract_string(document, key_field) AS key_text,
        json_extract_string(document, time_field) AS time_text,
        json_extract_string(document, amount_field) AS amount_text,
        try_strptime(time_text, '%Y-%m-%dT%H:%M:%S') AS instant
    FROM dead_letter LEFT JOIN fields ON feed = source_system || '_' || source_table
    WHERE resolved_at IS NULL
)
SELECT dead_letter_id,
    CASE WHEN payload IS NULL THEN 'no_payload' WHEN feed IS NULL THEN 'unknown_source'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN key_text IS NOT NULL AND strftime(instant, '%Y-%m-%dT%H:%M:%S') = time_text
        THEN 'replayed' ELSE 'invalid' END AS outcome,
    if(outcome = 'replayed', key_text, NULL) AS record_key,
    if(outcome = 'replayed', instant, NULL) AS change_time,
    if(outcome = 'replayed', try_cast(amount_text AS DECIMAL(18,4)), NULL) AS amount
FROM parsed
