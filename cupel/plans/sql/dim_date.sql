WITH years AS (
    SELECT DISTINCT year(unnest([order_date, shipping_date, due_date])) AS year FROM loaded_sales_lines
), days AS (
    SELECT unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY))::DATE AS day
    FROM years
)
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS calendar_date, year(day)::INT AS year,
    quarter(day)::INT AS quarter, month(day)::INT AS month, day(day)::INT AS day_of_month,
    week(day)::INT AS iso_week, isodow(day)::INT AS weekday, isodow(day) > 5 AS is_weekend,
    day(day + 1) = 1 AS is_month_end
FROM days
