SELECT feed, change_id, record_key, change_time, extracted_at,
    max(change_time) OVER (PARTITION BY feed ORDER BY extracted_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS watermark,
    (epoch_us(watermark) - epoch_us(change_time)) // 1000000 AS seconds_behind
FROM (SELECT DISTINCT * FROM deliveries)
QUALIFY watermark IS NOT NULL AND (change_time IS NULL OR change_time <= watermark)
