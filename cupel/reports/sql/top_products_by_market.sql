SELECT country, category,
    (row_number() OVER (PARTITION BY country, category ORDER BY amount DESC, product_key))::INT AS sales_rank,
    product_key, product_number, product_name, amount AS sales_amount
FROM (
    SELECT country, category, product_key, product_number, product_name,
        coalesce(sum(sales_amount), 0)::BIGINT AS amount
    FROM described_sales
    WHERE product_key IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 5
