SELECT lost.cst_id, lost.cst_key, lost.cst_firstname, lost.cst_lastname, lost.cst_marital_status, lost.cst_gndr,
    lost.cst_create_date,
    CASE
        WHEN lost.cst_create_date IS DISTINCT FROM kept.cst_create_date THEN 'superseded'
        WHEN [lost.cst_key, lost.cst_firstname, lost.cst_lastname, lost.cst_marital_status, lost.cst_gndr]
            IS DISTINCT FROM
            [kept.cst_key, kept.cst_firstname, kept.cst_lastname, kept.cst_marital_status, kept.cst_gndr]
            THEN 'tie'
        ELSE 'repeat'
    END AS reason,
    kept.cst_create_date AS kept_create_date
FROM ranked_customer_records lost JOIN ranked_customer_records kept USING (cst_id)
WHERE lost.place > 1 AND kept.place = 1
UNION ALL
SELECT *, 'null_id', NULL FROM crm_cust_info WHERE cst_id IS NULL
