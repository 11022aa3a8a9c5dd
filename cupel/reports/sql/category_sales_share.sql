WITH amounts AS (
    SELECT category, subcategory, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM described_sales
    GROUP BY ALL
)
SELECT *, (sum(sales_amount) OVER (PARTITION BY category))::BIGINT AS category_amount,
    sales_amount / nullif(category_amount, 0) AS share_of_category,
    sales_amount / nullif(sum(sales_amount) OVER (), 0) AS share_of_total
FROM amounts
