SELECT (3 - bit_count(grouping(fiscal_year, fiscal_quarter, category)))::INT AS level,
    currency_code, fiscal_year, fiscal_quarter, category, count(*) AS line_count,
    count(DISTINCT (source_system, order_number)) AS order_count,
    coalesce(sum(total_amount), 0) AS total_amount
FROM (
    SELECT * REPLACE (coalesce(category, 'Unknown') AS category),
        (year(order_date) + if(month(order_date) >= 7, 1, 0))::INT AS fiscal_year,
        ((month(order_date) + 5) % 12 // 3 + 1)::INT AS fiscal_quarter
    FROM fact_sales LEFT JOIN dim_product USING (product_sku)
    WHERE year(order_date) BETWEEN 2020 AND 2030
)
GROUP BY currency_code, ROLLUP (fiscal_year, fiscal_quarter, category)
