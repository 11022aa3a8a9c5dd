WITH sold AS (
    SELECT product_number, year(order_date)::INT AS year, coalesce(sum(sls_quantity), 0) AS units,
        coalesce(sum(sales_amount), 0) AS amount
    FROM loaded_sales_lines
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT coalesce(later.year, earlier.year + 1) AS order_year, coalesce(earlier.amount, 0) AS was,
        coalesce(later.amount, 0) AS became,
        if(earlier.units > 0 AND later.units > 0, earlier.amount * later.units // earlier.units, NULL) AS repriced
    FROM sold later
    FULL JOIN sold earlier
        ON later.product_number IS NOT DISTINCT FROM earlier.product_number AND later.year = earlier.year + 1
)
SELECT order_year, sum(was)::BIGINT AS previous_amount, coalesce(sum(repriced - was), 0)::BIGINT AS volume_effect,
    coalesce(sum(became - repriced), 0)::BIGINT AS price_effect, sum(if(repriced IS NULL, became, 0))::BIGINT AS gained,
    sum(if(repriced IS NULL, -was, 0))::BIGINT AS lost, sum(became)::BIGINT AS sales_amount
FROM compared
WHERE order_year IN (SELECT year FROM sold)
GROUP BY ALL
