WITH visits AS (
    SELECT DISTINCT sls_cust_id AS buyer, order_date, min(order_date) OVER (PARTITION BY sls_cust_id) AS first_date
    FROM loaded_sales_lines
)
SELECT report_date,
    count(DISTINCT buyer) FILTER (order_date = report_date) AS active_1d,
    count(DISTINCT buyer) FILTER (order_date > report_date - 30) AS active_30d,
    count(DISTINCT buyer) AS active_365d,
    count(DISTINCT buyer) FILTER (first_date = report_date) AS new_customers
FROM report_days LEFT JOIN visits ON order_date BETWEEN report_date - 364 AND report_date
GROUP BY ALL
