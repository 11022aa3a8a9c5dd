SELECT prd_id, prd_line, product_line FROM product_versions WHERE NOT merged
