WITH codes AS (
    SELECT currency_code, min(extracted_at) >= '2025-10-01' AS came_later
    FROM currency_mentions GROUP BY ALL
)
SELECT currency_code, row_number() OVER (ORDER BY came_later, currency_code) AS currency_key,
    if(currency_code = 'USD', 'US Dollar', currency_code) AS currency_name,
    if(currency_code = 'USD', 1, newest_rate)::DECIMAL(18,8) AS exchange_rate,
    if(currency_code = 'USD', DATE '2026-01-01', quoted_on) AS rate_date
FROM codes LEFT JOIN newest_quotes USING (currency_code)
