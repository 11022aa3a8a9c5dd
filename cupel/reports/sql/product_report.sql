SELECT product_key, product.product_number, product.category, product.cost, count(DISTINCT order_number) AS orders,
    count(DISTINCT customer_id) AS customers, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
    coalesce(sum(quantity), 0)::BIGINT AS quantity, min(order_date) AS first_order_date,
    max(order_date) AS last_order_date, if(sum(quantity) > 0, sum(sales_amount) / sum(quantity), NULL) AS average_price
FROM dim_product product LEFT JOIN described_sales USING (product_key)
GROUP BY ALL
