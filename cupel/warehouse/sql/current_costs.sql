SELECT prd_key AS product_number, prd_cost AS cost FROM current_product_versions
