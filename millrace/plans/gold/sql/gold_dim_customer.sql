WITH opened AS (
    SELECT * FROM party_snapshots WHERE party_type = 'customer'
    QUALIFY (address, city, postal_code, region) IS DISTINCT FROM
        lag((address, city, postal_code, region)) OVER (PARTITION BY natural_key ORDER BY valid_from)
)
SELECT natural_key, (row_number() OVER history)::INT AS version_number,
    row_number() OVER (ORDER BY valid_from, natural_key) AS customer_key,
    party_name, region, segment, address, city, postal_code, valid_from,
    coalesce(lead(valid_from) OVER history, '9999-12-31 23:59:59.999999') AS valid_to,
    lead(valid_from) OVER history IS NULL AS is_current
FROM opened WINDOW history AS (PARTITION BY natural_key ORDER BY valid_from)
UNION ALL
SELECT 'Unknown', 0, -1, 'Unknown', NULL, NULL, NULL, NULL, NULL,
    TIMESTAMP '1970-01-01', TIMESTAMP '9999-12-31 23:59:59.999999', true
