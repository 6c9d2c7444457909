WITH compared AS (
    SELECT product_sku, b.change_id IS NULL AS is_new, a.change_id IS NULL AS is_absent,
        b.standard_cost AS old_cost, a.standard_cost AS new_cost,
        if(b.product_name IS DISTINCT FROM a.product_name, ['product_name'], [])
            || if(b.standard_cost IS DISTINCT FROM a.standard_cost, ['standard_cost'], [])
            || if(b.category IS DISTINCT FROM a.category, ['category'], []) AS differing
    FROM (
        SELECT * FROM product_master WHERE product_sku IS NOT NULL AND extracted_at < '2025-07-01'
        QUALIFY NOT is_deleted AND 1 = row_number() OVER (
            PARTITION BY product_sku ORDER BY last_modified DESC NULLS LAST, change_id DESC)
    ) b
    FULL JOIN live_products a USING (product_sku)
)
SELECT product_sku,
    CASE WHEN is_new THEN 'new' WHEN is_absent THEN 'absent'
        WHEN len(differing) > 0 THEN 'changed' ELSE 'same' END AS change_type,
    if(change_type = 'changed', differing, []) AS changed_columns, old_cost, new_cost
FROM compared
