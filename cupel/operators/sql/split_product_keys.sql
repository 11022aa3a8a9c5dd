SELECT prd_id, prd_key, cat_id FROM silver_products
