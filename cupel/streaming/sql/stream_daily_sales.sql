SELECT sls_order_dt AS order_date, count(DISTINCT sls_ord_num) AS orders, count(*) AS line_count,
    coalesce(sum(sls_quantity), 0)::BIGINT AS quantity, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM merge_sales_orders
WHERE received_at IS NOT NULL
GROUP BY ALL
