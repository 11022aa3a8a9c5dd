-- Silver combines two business units.
SELECT business_unit, sls_ord_num AS order_number, product_key, customer_key, order_date, shipping_date, due_date,
    sales_amount, sls_quantity AS quantity, price, customer_id, country, product.product_number, category, cost
FROM loaded_sales_lines line
LEFT JOIN dim_product product ON upper(product.product_number) = line.product_number
LEFT JOIN dim_customer ON customer_id = sls_cust_id
