WITH staged_orders AS (
    SELECT *, extracted_at < '2025-10-01' AS is_early,
        max(last_modified) FILTER (is_early) OVER (PARTITION BY source_system) AS mark
    FROM order_changes QUALIFY is_early OR mark IS NULL OR last_modified > mark
),
staged_parties AS (
    SELECT *, extracted_at < '2025-10-01' AS is_early,
        max(last_modified) FILTER (is_early) OVER () AS mark
    FROM party_master QUALIFY is_early OR mark IS NULL OR last_modified > mark
),
orders_by_run AS (
    SELECT * FROM (SELECT *, unnest(if(is_early, [1, 2], [2])) AS run FROM staged_orders)
    WHERE order_number IS NOT NULL
    QUALIFY NOT is_deleted AND order_date IS NOT NULL AND (total_amount < 0) IS NOT TRUE
        AND 1 = row_number() OVER (PARTITION BY run, source_system, order_number
            ORDER BY last_modified DESC NULLS LAST, change_id DESC)
),
customers_by_run AS (
    SELECT * FROM (SELECT *, unnest(if(is_early, [1, 2], [2])) AS run FROM staged_parties)
    WHERE party_type = 'customer' AND party_id IS NOT NULL
    QUALIFY NOT is_deleted AND 1 = row_number() OVER (
        PARTITION BY run, party_id ORDER BY last_modified DESC NULLS LAST, change_id DESC)
),
versions AS (
    SELECT party_id, count(*) FILTER (run = 1) AS after_run_1,
        count(DISTINCT (address, city, postal_code, region)) AS after_run_2
    FROM customers_by_run GROUP BY ALL
)
SELECT o.source_system, o.order_number, o.customer_id, o.total_amount,
    coalesce(if(earlier.customer_id = o.customer_id, after_run_1, after_run_2), 0)::INT AS customer_version,
    coalesce(earlier.run, 2) AS first_run,
    customer_version = 0 OR customer_version = after_run_2 AS version_is_current
FROM orders_by_run o
LEFT JOIN orders_by_run earlier ON earlier.run = 1 AND earlier.source_system = o.source_system
    AND earlier.order_number = o.order_number
LEFT JOIN versions ON party_id = o.customer_id
WHERE o.run = 2
