SELECT sls_ord_num, sls_order_dt, order_date FROM loaded_sales_lines
