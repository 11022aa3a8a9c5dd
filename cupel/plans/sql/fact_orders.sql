SELECT sls_ord_num AS order_number, if(count(DISTINCT sls_cust_id) = 1, max(sls_cust_id), NULL) AS customer_id,
    min(order_date) AS order_date, min(shipping_date) AS first_shipping_date,
    if(bool_and(shipping_date IS NOT NULL), max(shipping_date), NULL) AS completed_date,
    CASE
        WHEN first_shipping_date IS NULL THEN 'open'
        WHEN completed_date IS NULL THEN 'partly_shipped'
        ELSE 'shipped'
    END AS status,
    count(*) AS line_count, coalesce(sum(sls_quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
    coalesce(sum(sales_amount) FILTER (shipping_date IS NULL), 0)::BIGINT AS unshipped_amount
FROM loaded_sales_lines
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num
