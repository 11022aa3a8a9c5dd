SELECT sls_ord_num AS order_number, count(*) AS line_count, count(*) - count(DISTINCT line) AS repeated_lines,
    count(DISTINCT sls_cust_id) AS customers, count(DISTINCT order_date) AS order_dates
FROM loaded_sales_lines line
WHERE sls_ord_num IS NOT NULL
GROUP BY ALL
HAVING repeated_lines > 0 OR customers > 1 OR order_dates > 1
