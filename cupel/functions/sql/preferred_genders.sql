SELECT cst_id, cst_gndr, gen, coalesce(nullif(cst_gndr, 'N/A'), gen, 'N/A') AS gender
FROM silver_customers LEFT JOIN demographics_by_id USING (cst_id)
