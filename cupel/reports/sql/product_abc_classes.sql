WITH amounts AS (
    SELECT product_number, sum(sales_amount)::BIGINT AS sales_amount
    FROM loaded_sales_lines
    WHERE product_number IS NOT NULL
    GROUP BY ALL
    HAVING sum(sales_amount) > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(sales_amount) OVER best_first - sales_amount AS ahead,
        sum(sales_amount) OVER () AS whole
    FROM amounts
    WINDOW best_first AS (ORDER BY sales_amount DESC, product_number)
)
SELECT product_number, sales_amount, sales_rank, (ahead + sales_amount) / whole AS cumulative_share,
    CASE WHEN ahead * 100 < whole * 80 THEN 'A' WHEN ahead * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
