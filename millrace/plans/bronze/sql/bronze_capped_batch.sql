WITH batch AS (
    SELECT feed, change_id, record_key, change_time
    FROM (SELECT DISTINCT * FROM deliveries WHERE change_time > '2024-02-01')
    QUALIFY rank() OVER (PARTITION BY feed ORDER BY change_time) <= 10000
)
SELECT *, max(change_time) OVER (PARTITION BY feed) AS next_watermark FROM batch
