WITH flagged AS (
    SELECT *, resolved_at IS NULL AND retry_count < 3 AND error_message IS NOT NULL AS retried,
        resolved_at IS NULL AND (retry_count >= 3 OR retried AND retry_count = 2) AS abandoned
    FROM dead_letter
)
SELECT dead_letter_id, source_system, source_table, retry_count + retried::INT AS retry_count,
    if(retried, TIMESTAMP '2026-01-01', last_retry_at) AS last_retry_at,
    if(abandoned, TIMESTAMP '2026-01-01', resolved_at) AS resolved_at, retried, abandoned
FROM flagged
