WITH held (lookup_name, lookup_key) AS (
    SELECT 'demographics', cst_id::TEXT FROM demographics_by_id
    UNION ALL SELECT 'locations', cst_id::TEXT FROM locations_by_id
    UNION ALL SELECT 'categories', upper(rtrim(id, ' ')) FROM erp_px_cat_g1v2
    UNION ALL SELECT 'products', upper(product_number) FROM dim_product
), wanted (wanted_from, wanted_key) AS (
    SELECT unnest(['demographics', 'locations']), cst_id::TEXT FROM silver_customers
    UNION ALL SELECT 'categories', upper(cat_id) FROM current_product_versions
    UNION ALL SELECT 'products', product_number FROM loaded_sales_lines
)
SELECT *, (SELECT count(*) FROM wanted WHERE wanted_from = lookup_name AND wanted_key = lookup_key) AS left_rows,
    (SELECT count(*) FROM wanted WHERE wanted_from = lookup_name AND wanted_key = lookup_key) * (lookup_rows - 1)
        AS extra_rows
FROM (SELECT *, count(*) AS lookup_rows FROM held WHERE lookup_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
