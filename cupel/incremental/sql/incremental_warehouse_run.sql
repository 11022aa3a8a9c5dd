SELECT sls_ord_num AS order_number, sls_order_dt AS order_date, sls_sales AS sales_amount, sls_quantity AS quantity,
    customer.cst_id AS customer_id, cst_lastname AS last_name, cntry AS country, product_id, category, cost
FROM merge_sales_orders
LEFT JOIN (SELECT * FROM product_dimensions WHERE merged) ON upper(product_number) = upper(rtrim(sls_prd_key, ' '))
LEFT JOIN upsert_customers customer ON customer.cst_id = sls_cust_id
LEFT JOIN demographics_by_id person ON person.cst_id = customer.cst_id
LEFT JOIN locations_by_id home ON home.cst_id = customer.cst_id
