SELECT * EXCLUDE (id) FROM silver_products LEFT JOIN erp_px_cat_g1v2 ON upper(rtrim(id, ' ')) = upper(cat_id)
