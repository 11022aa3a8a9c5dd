-- The product dimension before and after the updates are merged.
SELECT merged,
    row_number() OVER (
        PARTITION BY merged
        ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST,
            category_id NULLS FIRST, cat NULLS FIRST, subcat NULLS FIRST, cost, product_line,
            maintenance NULLS FIRST
    ) AS product_key,
    prd_id AS product_id, product_number, prd_nm AS product_name, category_id, cat AS category,
    subcat AS subcategory, cost, product_line, maintenance, start_date
FROM product_versions
LEFT JOIN erp_px_cat_g1v2 ON upper(rtrim(id, ' ')) = upper(category_id)
WHERE end_date IS NULL
