-- Raw customer records that have an id, ranked within it; 1 is the record that silver keeps.
SELECT *, row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
        cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST
) AS place
FROM customer_records
WHERE cst_id IS NOT NULL AND received_at IS NULL
