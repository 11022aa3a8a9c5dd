SELECT COLUMNS('^cst_') FROM ranked_customer_records WHERE place = 1
