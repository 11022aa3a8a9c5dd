WITH misses AS (
    SELECT 'customer' AS dimension_name, sls_cust_id::TEXT AS natural_key, false AS is_listed, sales_amount, order_date
    FROM loaded_sales_lines ANTI JOIN crm_cust_info ON cst_id = sls_cust_id
    UNION ALL
    SELECT 'product', product_number, product_number IN (SELECT upper(prd_key) FROM silver_products), sales_amount,
        order_date
    FROM loaded_sales_lines ANTI JOIN current_product_versions ON upper(prd_key) = product_number
)
SELECT dimension_name, natural_key,
    CASE WHEN natural_key IS NULL THEN 'null_key' WHEN is_listed THEN 'not_current' ELSE 'unknown' END AS cause,
    count(*) AS line_count, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount, max(order_date) AS last_order_date
FROM misses
GROUP BY ALL
