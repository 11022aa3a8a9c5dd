WITH ids (customer_id) AS (
    SELECT cst_id FROM crm_cust_info UNION SELECT cst_id FROM demographics_by_id
    UNION SELECT cst_id FROM locations_by_id UNION SELECT sls_cust_id FROM crm_sales_details
), counted AS (
    SELECT customer_id,
        (SELECT count(*) FROM crm_cust_info WHERE cst_id = customer_id) AS crm_rows,
        (SELECT count(*) FROM demographics_by_id WHERE cst_id = customer_id) AS demographics_rows,
        (SELECT count(*) FROM locations_by_id WHERE cst_id = customer_id) AS location_rows,
        (SELECT count(*) FROM crm_sales_details WHERE sls_cust_id = customer_id) AS sales_lines
    FROM ids
    WHERE customer_id IS NOT NULL
)
SELECT * FROM counted WHERE 0 IN (crm_rows, demographics_rows, location_rows)
