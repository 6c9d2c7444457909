WITH days AS (
    SELECT day::DATE AS full_date FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(day)
)
SELECT full_date, strftime(full_date, '%Y%m%d')::INT AS date_key,
    (dayofweek(full_date) + 1)::INT AS day_of_week, dayname(full_date) AS day_name,
    month(full_date)::INT AS month, monthname(full_date) AS month_name,
    quarter(full_date)::INT AS quarter, year(full_date)::INT AS year,
    strftime(full_date, '%U')::INT + (dayofweek(date_trunc('year', full_date)) <> 0)::INT AS week_of_year,
    (year(full_date) + if(month(full_date) >= 7, 1, 0))::INT AS fiscal_year,
    ((month(full_date) + 5) % 12 // 3 + 1)::INT AS fiscal_quarter,
    (SELECT count(*) FROM fact_sales WHERE order_date = full_date) AS sales_rows,
    (SELECT count(*) FROM fact_procurement WHERE po_date = full_date) AS procurement_rows,
    (SELECT count(*) FROM fact_shipment WHERE ship_date = full_date) AS shipment_rows,
    (SELECT count(*) FROM fact_inventory WHERE snapshot_date = full_date) AS inventory_rows
FROM days
