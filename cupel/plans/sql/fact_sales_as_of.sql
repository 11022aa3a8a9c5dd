SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_cust_id AS customer_id, order_date,
    sales_amount, sls_quantity AS quantity, prd_id AS product_id, cat_id AS category_id, prd_cost AS cost,
    prd_start_dt AS version_start
FROM (SELECT *, row_number() OVER () AS line_id FROM loaded_sales_lines) line
LEFT JOIN silver_products
    ON upper(prd_key) = line.product_number
    AND order_date BETWEEN prd_start_dt AND coalesce(prd_end_dt, DATE 'infinity')
QUALIFY 1 = row_number() OVER (
    PARTITION BY line_id ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC, cat_id DESC
)
