SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) - count(received_at) AS lines_removed,
    count(received_at) AS lines_added,
    coalesce(sum(sls_sales) FILTER (received_at IS NULL), 0)::BIGINT AS amount_removed,
    coalesce(sum(sls_sales) FILTER (received_at IS NOT NULL), 0)::BIGINT AS amount_added,
    amount_added - amount_removed AS amount_change
FROM (
    SELECT * FROM merge_sales_orders WHERE received_at IS NOT NULL
    UNION ALL BY NAME SELECT * FROM silver_sales SEMI JOIN crm_sales_updates USING (sls_ord_num)
)
GROUP BY order_month
