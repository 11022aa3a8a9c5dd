SELECT cst_id, cst_key, first_name AS cst_firstname, last_name AS cst_lastname, marital_status AS cst_marital_status,
    gender AS cst_gndr, cst_create_date, received_at
FROM (
    SELECT *
    FROM customer_records
    WHERE cst_id IS NOT NULL AND fits AND received_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC NULLS LAST, received_at DESC, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
            cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST
    )
)
