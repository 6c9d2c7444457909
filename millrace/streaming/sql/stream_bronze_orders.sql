SELECT source_system, change_id, order_number AS natural_key, customer_id, ordered_at AS order_date,
    total_amount, order_status AS source_status, last_modified, is_deleted, extracted_at
FROM order_changes
