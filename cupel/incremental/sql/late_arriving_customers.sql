WITH strangers AS (
    SELECT sls_cust_id AS customer_id, count(*) AS line_count
    FROM crm_sales_details ANTI JOIN crm_cust_info ON cst_id = sls_cust_id
    WHERE sls_cust_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, (SELECT count(*) FROM dim_customer) + row_number() OVER (ORDER BY customer_id) AS customer_key,
    cst_id IS NOT NULL AS resolved, cst_firstname AS first_name, cst_lastname AS last_name,
    cst_create_date AS create_date, line_count
FROM strangers LEFT JOIN upsert_customers ON cst_id = customer_id
