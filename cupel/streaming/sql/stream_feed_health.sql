WITH arrivals (feed, received_at, lacks_key, own_date) AS (
    SELECT 'crm_cust_updates', received_at, cst_id IS NULL, cst_create_date FROM crm_cust_updates
    UNION ALL SELECT 'crm_prd_updates', received_at, prd_id IS NULL, prd_start_dt::DATE FROM crm_prd_updates
    UNION ALL SELECT 'crm_sales_updates', received_at, sls_ord_num IS NULL, order_date FROM sales_lines
)
SELECT feed, date_trunc('hour', received_at) AS window_start, count(*) AS row_count,
    count(*) FILTER (lacks_key) AS null_key_rows, count(*) - count(own_date) AS undated_rows,
    count(*) FILTER (own_date < received_at::DATE - 1) AS stale_rows
FROM arrivals
WHERE received_at IS NOT NULL
GROUP BY ALL
