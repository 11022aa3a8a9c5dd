SELECT *, if(price > median_price, 'high', 'low') AS direction
FROM (
    SELECT sls_ord_num AS order_number, product_number, order_date, sls_quantity AS quantity, price,
        median(price::DOUBLE) OVER (PARTITION BY product_number) AS median_price
    FROM loaded_sales_lines
    WHERE product_number IS NOT NULL AND price > 0
)
WHERE price > 10 * median_price OR median_price > 10 * price
