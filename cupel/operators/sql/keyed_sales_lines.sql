SELECT line.* EXCLUDE (sls_prd_key, sls_cust_id), product_key, customer_key
FROM crm_sales_details line
LEFT JOIN dim_product ON upper(product_number) = upper(rtrim(sls_prd_key, ' '))
LEFT JOIN dim_customer ON customer_id = sls_cust_id
