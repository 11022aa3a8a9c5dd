-- The customer records of the full load and of the updates, with cleaned values beside the raw ones.
SELECT *,
    trim(cst_firstname, ' ') AS first_name,
    trim(cst_lastname, ' ') AS last_name,
    coalesce(MAP {'m': 'Married', 's': 'Single'}[lower(trim(cst_marital_status, ' '))], 'N/A') AS marital_status,
    coalesce(MAP {'f': 'Female', 'm': 'Male'}[lower(trim(cst_gndr, ' '))], 'N/A') AS gender,
    greatest(length(cst_key), length(cst_firstname), length(cst_lastname), length(cst_marital_status),
        length(cst_gndr), 0) <= 50 AS fits
FROM (SELECT * FROM crm_cust_info UNION ALL BY NAME SELECT * FROM crm_cust_updates)
