SELECT source_system, order_number, currency_code, total_amount,
    if(currency_code = 'USD', 1, coalesce(rate, newest_rate))::DECIMAL(18,8) AS exchange_rate,
    CASE WHEN currency_code = 'USD' THEN 'base' WHEN rate IS NOT NULL THEN 'order'
        WHEN newest_rate IS NOT NULL THEN 'latest' ELSE 'none' END AS rate_source,
    round(total_amount::DECIMAL(38,4) * exchange_rate, 4)::DECIMAL(38,4) AS amount_usd
FROM live_orders LEFT JOIN newest_quotes USING (currency_code)
