-- The distinct products of each order.
SELECT DISTINCT sls_ord_num AS basket, product_number AS item
FROM loaded_sales_lines
WHERE sls_ord_num IS NOT NULL AND product_number IS NOT NULL
