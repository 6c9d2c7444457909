WITH counted AS (
    UNPIVOT (
        SELECT 'sage_sales_orders' AS feed,
            [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
        FROM sage_sales_orders
        UNION ALL BY NAME
        SELECT 'sage_invoices' AS feed,
            [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
        FROM sage_invoices
        UNION ALL BY NAME
        SELECT 'sap_sales_orders' AS feed,
            [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
        FROM sap_sales_orders
        UNION ALL BY NAME
        SELECT 'sap_invoices' AS feed,
            [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
        FROM sap_invoices
        UNION ALL BY NAME
        SELECT 'custom_inventory' AS feed,
            [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
        FROM custom_inventory
    )
    ON COLUMNS(* EXCLUDE feed) INTO NAME column_name VALUE counts
)
SELECT feed, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
    counts[2] - counts[3] AS blank_count, null_count / nullif(row_count, 0) AS null_share
FROM counted
