WITH daily AS (
    SELECT *, [first_name, last_name, marital_status, gender] AS state
    FROM customer_records
    WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cst_id, cst_create_date
        ORDER BY received_at DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
            cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST
    )
), openings AS (
    SELECT * FROM daily QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cst_id ORDER BY cst_create_date)
)
SELECT cst_id AS customer_id, (row_number() OVER history)::INT AS version_no, first_name, last_name, marital_status,
    gender, cst_create_date AS valid_from, lead(cst_create_date) OVER history - 1 AS valid_to
FROM openings
WINDOW history AS (PARTITION BY cst_id ORDER BY cst_create_date)
