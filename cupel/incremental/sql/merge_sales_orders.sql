SELECT sls_ord_num, sls_prd_key, sls_cust_id, order_date AS sls_order_dt, shipping_date AS sls_ship_dt,
    due_date AS sls_due_dt, sales_amount AS sls_sales, sls_quantity, price AS sls_price, received_at
FROM sales_lines
WHERE received_at IS NULL OR sls_ord_num IS NOT NULL
QUALIFY rank() OVER (PARTITION BY sls_ord_num ORDER BY received_at DESC NULLS LAST) = 1
