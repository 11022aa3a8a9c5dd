SELECT customer_id, row_number() OVER (ORDER BY load_no, customer_id) AS customer_key, load_no
FROM (
    SELECT cst_id AS customer_id,
        min(CASE WHEN received_at IS NULL THEN 0 WHEN received_at < TIMESTAMP '2025-01-15' THEN 1 ELSE 2 END) AS load_no
    FROM customer_records
    WHERE cst_id IS NOT NULL
    GROUP BY ALL
)
