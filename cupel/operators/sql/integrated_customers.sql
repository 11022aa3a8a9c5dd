SELECT * FROM silver_customers LEFT JOIN demographics_by_id USING (cst_id) LEFT JOIN locations_by_id USING (cst_id)
