SELECT grouping(order_year, country, category, product_line)::INT AS rolled_up, order_year, country, category,
    product_line, count(*) AS fact_rows, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
    coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM (SELECT *, year(order_date)::INT AS order_year FROM described_sales)
GROUP BY CUBE (order_year, country, category, product_line)
HAVING count(*) > 0
