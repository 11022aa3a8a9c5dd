SELECT report_date, count(order_date) AS open_lines, coalesce(sum(sls_quantity), 0)::BIGINT AS open_quantity,
    coalesce(sum(sales_amount), 0)::BIGINT AS open_amount
FROM report_days
LEFT JOIN loaded_sales_lines ON order_date <= report_date AND coalesce(shipping_date, DATE 'infinity') > report_date
GROUP BY ALL
