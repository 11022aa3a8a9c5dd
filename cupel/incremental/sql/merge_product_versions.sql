SELECT prd_id, category_id AS cat_id, product_number AS prd_key, prd_nm, cost AS prd_cost,
    product_line AS prd_line, start_date AS prd_start_dt, end_date AS prd_end_dt
FROM product_versions
WHERE merged
