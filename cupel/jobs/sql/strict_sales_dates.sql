SELECT column_name, raw_value, count(*) AS line_count, min(sls_ord_num) AS first_order
FROM crm_sales_details UNPIVOT (raw_value FOR column_name IN (sls_order_dt, sls_ship_dt, sls_due_dt))
WHERE length(raw_value::TEXT) = 8 AND (raw_value < 0 OR try_strptime(raw_value::TEXT, '%Y%m%d') IS NULL)
GROUP BY ALL
