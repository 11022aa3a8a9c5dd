SELECT * EXCLUDE (gender)
FROM crm_cust_info records (customer_id, customer_number, first_name, last_name, marital_status, gender, create_date)
