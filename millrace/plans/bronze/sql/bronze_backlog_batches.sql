WITH RECURSIVE times AS (
    SELECT feed, change_time, count(DISTINCT change_id) AS changes,
        sum(changes) OVER (PARTITION BY feed ORDER BY change_time NULLS FIRST)::BIGINT AS upto
    FROM deliveries GROUP BY feed, change_time
),
batches (feed, batch_no, taken_before, taken) AS (
    SELECT DISTINCT feed, 0, 0::BIGINT, 0::BIGINT FROM times
    UNION ALL
    SELECT b.feed, batch_no + 1, taken, max(upto)
    FROM batches b JOIN times t ON t.feed = b.feed AND upto > taken AND upto - changes < taken + 10000
    GROUP BY b.feed, batch_no, taken
)
SELECT b.feed, batch_no, sum(changes)::BIGINT AS row_count, min(change_time) AS first_change_time,
    max(change_time) AS watermark
FROM batches b JOIN times t ON t.feed = b.feed AND upto > taken_before AND upto <= taken
GROUP BY ALL
