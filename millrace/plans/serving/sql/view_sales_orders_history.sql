WITH customers_then AS (
    SELECT o.source_system, order_number, party_id, address, city, postal_code, region
    FROM live_orders o
    JOIN party_master p ON party_type = 'customer' AND party_id = customer_id
        AND (p.last_modified IS NULL OR p.last_modified <= ordered_at)
    QUALIFY NOT p.is_deleted AND 1 = row_number() OVER (PARTITION BY o.source_system, order_number
        ORDER BY p.last_modified DESC NULLS LAST, p.change_id DESC)
)
SELECT o.source_system, order_number, order_date, customer_id, total_amount,
    t.region AS region_then, t.city AS city_then,
    n.party_name AS customer_name, n.region AS region_now, n.city AS city_now,
    t.party_id IS NOT NULL AND n.party_id IS NOT NULL
        AND (t.address, t.city, t.postal_code, t.region)
            IS DISTINCT FROM (n.address, n.city, n.postal_code, n.region) AS has_moved
FROM live_orders o
LEFT JOIN customers_then t USING (source_system, order_number)
LEFT JOIN live_customers n ON n.party_id = customer_id
WHERE order_date IS NOT NULL
