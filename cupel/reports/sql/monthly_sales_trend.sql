WITH months AS (
    SELECT country, date_trunc('month', order_date)::DATE AS order_month,
        coalesce(sum(sales_amount), 0)::BIGINT AS amount
    FROM described_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT here.*, other.amount AS other_amount, date_diff('month', other.order_month, here.order_month) AS back
    FROM months here JOIN months other ON here.country IS NOT DISTINCT FROM other.country
    WHERE other.order_month <= here.order_month
)
SELECT country, order_month, amount AS sales_amount,
    (sum(other_amount) FILTER (back < month(order_month)))::BIGINT AS year_to_date,
    sum(other_amount) FILTER (back < 3) / 3 AS moving_average,
    coalesce(sum(other_amount) FILTER (back = 12), 0)::BIGINT AS previous_year_amount,
    if(previous_year_amount > 0, (amount - previous_year_amount) / previous_year_amount, NULL) AS growth
FROM pairs
GROUP BY country, order_month, amount
