SELECT feed, extracted_at::DATE AS landed_date, count(*) AS changes,
    count(*) - count(change_time) AS untimed,
    count(*) FILTER (extracted_at <= change_time + INTERVAL 15 MINUTES) AS within_15_min,
    count(*) FILTER (extracted_at <= change_time + INTERVAL 4 HOURS) AS within_4_hours,
    floor(max(epoch_us(extracted_at) - epoch_us(change_time)) * 0.000001)::BIGINT AS max_lag_seconds
FROM (SELECT DISTINCT * FROM deliveries)
GROUP BY ALL
