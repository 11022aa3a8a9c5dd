WITH buyers AS (
    SELECT sls_cust_id AS customer_id, (DATE '2025-01-01' - max(order_date))::INT AS recency_days,
        count(DISTINCT sls_ord_num) AS orders, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM loaded_sales_lines
    WHERE sls_cust_id IS NOT NULL AND order_date < DATE '2025-01-01'
    GROUP BY ALL
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY sales_amount) - 1) // count(*) OVER ())::INT AS monetary_score
FROM buyers
