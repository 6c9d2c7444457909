WITH RECURSIVE contacts AS (
    SELECT * FROM (
        SELECT party_id, 'email' AS kind,
            translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
        FROM live_customers
        UNION ALL
        SELECT party_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM live_customers
    )
    WHERE contact <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20
),
links AS (
    SELECT a.party_id AS a, b.party_id AS b FROM contacts a JOIN contacts b USING (kind, contact)
),
reached (party_id, other) AS (
    SELECT party_id, party_id FROM live_customers
    UNION
    SELECT party_id, b FROM reached JOIN links ON a = other
),
winners AS (
    SELECT customer_id, count(*) OVER (PARTITION BY order_number) AS holders,
        round(total_amount::DECIMAL(38,4)
            * if(currency_code = 'USD', 1, coalesce(rate, newest_rate))::DECIMAL(18,8), 4) AS dollars
    FROM live_orders LEFT JOIN newest_quotes USING (currency_code)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_number ORDER BY last_modified DESC NULLS LAST, source_system)
)
SELECT golden_id, count(*) AS order_count, count(*) FILTER (holders > 1) AS merged_orders,
    count(*) - count(dollars) AS unconverted_orders, coalesce(sum(dollars), 0)::DECIMAL(38,4) AS amount_usd
FROM winners
LEFT JOIN (SELECT party_id, min(other) AS golden_id FROM reached GROUP BY ALL) ON party_id = customer_id
GROUP BY ALL
