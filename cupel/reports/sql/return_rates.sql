SELECT category, date_trunc('month', order_date)::DATE AS order_month,
    coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
    -coalesce(sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
    coalesce(sum(abs(sales_amount)) FILTER (quantity < 0), 0)::BIGINT AS refunded_amount,
    units_returned / nullif(units_sold, 0) AS return_rate
FROM described_sales
WHERE order_date IS NOT NULL
GROUP BY category, order_month
