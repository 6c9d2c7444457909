WITH stated AS (
    SELECT DISTINCT *, coalesce(list_filter(['Draft', 'Submitted', 'Approved', 'Received', 'Closed'],
        lambda name: lower(name) = translate(trim(status, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))[1], 'Other') AS state
    FROM purchase_order_lines
),
history AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY source_system, po_number, line_number ORDER BY last_modified, change_id) AS enters
    FROM stated WHERE NOT is_deleted AND last_modified IS NOT NULL
),
milestones AS (
    SELECT source_system, po_number, line_number,
        min(last_modified) FILTER (state = 'Draft') AS drafted_at,
        min(last_modified) FILTER (state = 'Submitted') AS submitted_at,
        min(last_modified) FILTER (state = 'Approved') AS approved_at,
        min(last_modified) FILTER (state = 'Received') AS received_at,
        min(last_modified) FILTER (state = 'Closed') AS closed_at,
        max(last_modified) FILTER (enters) AS state_since
    FROM history GROUP BY ALL
)
SELECT source_system, po_number, line_number, vendor_id, product_sku, state, drafted_at, submitted_at,
    approved_at, received_at, closed_at, state_since,
    (DATE '2026-01-01' - state_since::DATE)::INT AS days_in_state
FROM stated
SEMI JOIN live_purchases USING (change_id)
LEFT JOIN milestones USING (source_system, po_number, line_number)
