WITH cleaned AS (
    SELECT party_id, country, regexp_replace(trim(lower(party_name), ' '), ' +', ' ', 'g') AS name
    FROM live_customers
),
grams AS (
    SELECT *, count(*) OVER (PARTITION BY party_id) AS size
    FROM (
        SELECT DISTINCT party_id, country, substr(name, unnest(range(1, length(name) - 1)), 3) AS gram
        FROM cleaned
    )
)
SELECT a.party_id AS party_id_a, b.party_id AS party_id_b, a.country,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b ON a.country = b.country AND a.gram = b.gram AND a.party_id < b.party_id
GROUP BY a.party_id, b.party_id, a.country, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
