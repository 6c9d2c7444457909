SELECT feed, date_trunc('hour', extracted_at) AS window_start, count(*) AS row_count,
    count(*) FILTER (extracted_at > change_time + INTERVAL 15 MINUTES) AS over_target,
    floor(max(epoch_us(extracted_at) - epoch_us(change_time)) * 0.000001)::BIGINT AS max_lag_seconds
FROM deliveries
GROUP BY ALL
