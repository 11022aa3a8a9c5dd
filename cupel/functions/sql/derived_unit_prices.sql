SELECT sls_ord_num, sls_sales, sls_quantity, sls_price, price FROM loaded_sales_lines
