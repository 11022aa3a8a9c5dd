SELECT sls_ord_num, sls_sales, sls_quantity, sls_price, sales_amount FROM loaded_sales_lines
