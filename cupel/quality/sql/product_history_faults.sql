WITH neighbours AS (
    SELECT upper(prd_key) AS product_number, prd_id, prd_start_dt AS start_date, prd_end_dt AS end_date,
        lead(prd_id) OVER history AS next_prd_id, lead(prd_start_dt) OVER history AS next_start_date
    FROM silver_products
    WHERE prd_key <> '' AND prd_start_dt IS NOT NULL
    WINDOW history AS (PARTITION BY upper(prd_key) ORDER BY prd_start_dt, prd_end_dt NULLS LAST, prd_id NULLS FIRST)
)
SELECT *,
    CASE WHEN end_date IS NULL THEN 'left_open' WHEN end_date >= next_start_date THEN 'overlap' ELSE 'gap' END AS fault,
    abs(end_date - (next_start_date - 1))::INT AS fault_days
FROM neighbours
WHERE next_start_date IS NOT NULL AND end_date IS DISTINCT FROM next_start_date - 1
