SELECT *
FROM fact_sales
LEFT JOIN (SELECT COLUMNS(*) AS 'c_\0' FROM dim_customer) ON c_customer_key = customer_key
LEFT JOIN (SELECT COLUMNS(*) AS 'p_\0' FROM dim_product) ON p_product_key = product_key
WHERE c_customer_key + p_product_key IS NULL
