WITH changes AS (
    SELECT source_system || '_sales_orders' AS feed, change_id, last_modified AS change_time,
        source_system, order_number AS document_number, NULL AS line_number, order_status AS status,
        ['Draft', 'Submitted', 'Confirmed', 'Shipped', 'Invoiced', 'Closed'] AS states
    FROM order_changes WHERE NOT is_deleted
    UNION
    SELECT 'purchase_order_lines', change_id, last_modified, source_system, po_number, line_number,
        status, ['Draft', 'Submitted', 'Approved', 'Received', 'Closed']
    FROM purchase_order_lines WHERE NOT is_deleted AND line_number IS NOT NULL
),
placed AS (
    SELECT *, list_position(
        if(feed = 'sap_sales_orders', ['a', 'b', 'c', 'd', 'e', 'f'], [lower(s) FOR s IN states]),
        if(strlen(status) = length(status), lower(trim(status, ' ')), '')) AS place,
        coalesce(states[place], 'Other') AS to_state
    FROM changes
    WHERE source_system IS NOT NULL AND document_number IS NOT NULL AND change_time IS NOT NULL
)
SELECT feed, change_id, change_time, source_system, document_number, line_number,
    lag(to_state) OVER history AS from_state, to_state
FROM placed
WINDOW history AS (
    PARTITION BY feed, source_system, document_number, line_number ORDER BY change_time, change_id)
QUALIFY from_state <> to_state AND (place = lag(place) OVER history + 1) IS NOT TRUE
