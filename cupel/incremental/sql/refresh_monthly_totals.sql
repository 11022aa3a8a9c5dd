SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, upper(rtrim(sls_prd_key, ' ')) AS product_number,
    count(*) FILTER (is_final) AS line_count,
    coalesce(sum(sls_quantity) FILTER (is_final), 0)::BIGINT AS quantity,
    coalesce(sum(sls_sales) FILTER (is_final), 0)::BIGINT AS sales_amount,
    coalesce(sum(if(is_final, sls_sales, -sls_sales)), 0)::BIGINT AS amount_change
FROM (
    SELECT *, true AS is_final FROM merge_sales_orders
    UNION ALL BY NAME SELECT *, false AS is_final FROM silver_sales
)
GROUP BY ALL
HAVING line_count > 0
