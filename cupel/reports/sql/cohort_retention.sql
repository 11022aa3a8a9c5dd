WITH lines AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY sls_cust_id))::DATE AS cohort_month
    FROM loaded_sales_lines
    WHERE sls_cust_id IS NOT NULL AND order_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT sls_cust_id) AS cohort_size FROM lines GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
    count(DISTINCT sls_cust_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM lines JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
