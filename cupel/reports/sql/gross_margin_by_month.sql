WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, upper(category_id) AS category_id,
        count(*) AS line_count, count(*) FILTER (is_costed) AS costed_lines,
        coalesce(sum(sales_amount) FILTER (is_costed), 0)::BIGINT AS sales_amount,
        coalesce(sum(quantity::BIGINT * cost) FILTER (is_costed), 0)::BIGINT AS cost_amount
    FROM (SELECT *, list_count([sales_amount, quantity, cost]) = 3 AS is_costed FROM fact_sales_as_of)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, sales_amount - cost_amount AS margin, if(sales_amount > 0, margin / sales_amount, NULL) AS margin_rate
FROM months
