SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, end_date AS prd_end_dt
FROM product_versions
WHERE NOT merged
