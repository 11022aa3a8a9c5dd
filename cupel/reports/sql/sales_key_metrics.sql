SELECT if(grouping(label) = 1, 'all', label) AS period, count(*) AS fact_rows,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    count(DISTINCT order_number) AS orders, count(DISTINCT customer_id) AS customers,
    count(DISTINCT product_key) AS products, coalesce(sum(sales_amount), 0) / nullif(orders, 0) AS average_order_value
FROM (SELECT *, coalesce(year(order_date)::TEXT, 'undated') AS label FROM described_sales)
GROUP BY ROLLUP (label)
