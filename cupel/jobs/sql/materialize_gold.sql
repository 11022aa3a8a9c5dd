SELECT year(order_date)::INT AS order_year, count(*) AS fact_rows,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount, count(DISTINCT customer_id) AS customers,
    count(DISTINCT product_id) AS products,
    count(*) FILTER (customer_key IS NULL OR product_key IS NULL) AS orphan_rows
FROM described_sales
GROUP BY ALL
