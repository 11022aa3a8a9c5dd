SELECT cst_id, cst_key, first_name AS cst_firstname, last_name AS cst_lastname,
    marital_status AS cst_marital_status, gender AS cst_gndr, cst_create_date,
    TIMESTAMP '2025-01-01' AS dwh_create_date
FROM ranked_customer_records
WHERE place = 1
