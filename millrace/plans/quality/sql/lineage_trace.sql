WITH marked AS (
    SELECT *, extracted_at < '2025-10-01' AS is_early,
        max(last_modified) FILTER (is_early) OVER (PARTITION BY source_system) AS mark,
        (is_early OR mark IS NULL OR last_modified > mark) IS TRUE AS is_staged,
        row_number() OVER (ORDER BY last_modified NULLS FIRST, change_id) AS place
    FROM order_changes
)
SELECT source_system, order_number, count(DISTINCT change_id) AS source_changes,
    count(DISTINCT change_id) FILTER (is_staged) AS staged_changes,
    coalesce(arg_max(NOT is_deleted, place) FILTER (is_staged), false) AS in_silver,
    in_silver AND arg_max(ordered_at IS NOT NULL AND (total_amount < 0) IS NOT TRUE, place)
        FILTER (is_staged) AS in_gold,
    CASE WHEN staged_changes = 0 THEN 'bronze' WHEN NOT in_silver THEN 'silver'
        WHEN NOT in_gold THEN 'gold' END AS lost_at,
    NOT arg_max(is_staged, place) AS is_stale
FROM marked WHERE order_number IS NOT NULL
GROUP BY source_system, order_number
