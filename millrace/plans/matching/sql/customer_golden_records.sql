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
)
SELECT party_id, golden_id, count(*) OVER (PARTITION BY golden_id) AS group_size,
    first_value(party_name) OVER (PARTITION BY golden_id
        ORDER BY party_name IS NULL, last_modified DESC NULLS LAST, change_id DESC) AS golden_name
FROM (SELECT party_id, min(other) AS golden_id FROM reached GROUP BY ALL)
JOIN live_customers USING (party_id)
