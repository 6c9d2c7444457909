SELECT DISTINCT source_system, change_id, order_number AS source_id,
    if(order_number IS NULL, ['missing_key'], []) || if(ordered_at IS NULL, ['missing_date'], [])
        || if(total_amount < 0, ['negative_amount'], []) AS reasons,
    if(order_number IS NULL OR customer_id IS NULL, 50, 100)::DECIMAL(5,2) AS data_quality_score
FROM order_changes
WHERE len(reasons) > 0
