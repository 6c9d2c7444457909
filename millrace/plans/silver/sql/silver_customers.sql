WITH flagged AS (
    SELECT *, lag(is_deleted, 1, true) OVER history
        OR (address, city, postal_code, country)
            IS DISTINCT FROM lag((address, city, postal_code, country)) OVER history AS opens
    FROM party_timeline WHERE party_type = 'customer'
    WINDOW history AS (PARTITION BY natural_key ORDER BY changed_at)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY natural_key ORDER BY changed_at)::INT AS version_number
    FROM flagged WHERE NOT is_deleted
)
SELECT natural_key, version_number, min(changed_at) OVER one_version AS valid_from,
    coalesce(next_at, '9999-12-31 23:59:59.999999') AS valid_to, next_at IS NULL AS is_current,
    source_system, party_name, category, region, segment, address, city, postal_code, country,
    phone, email
FROM numbered
WINDOW one_version AS (PARTITION BY natural_key, version_number)
QUALIFY changed_at = max(changed_at) OVER one_version
