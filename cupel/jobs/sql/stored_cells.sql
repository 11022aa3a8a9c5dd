-- Every value of every table and view, as text.
WITH cells AS (
    SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, to_json(t) AS record FROM crm_cust_info t
    UNION ALL SELECT 'bronze', 'crm_prd_info', to_json(t) FROM crm_prd_info t
    UNION ALL SELECT 'bronze', 'crm_sales_details', to_json(t) FROM crm_sales_details t
    UNION ALL SELECT 'bronze', 'erp_cust_az12', to_json(t) FROM erp_cust_az12 t
    UNION ALL SELECT 'bronze', 'erp_loc_a101', to_json(t) FROM erp_loc_a101 t
    UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', to_json(t) FROM erp_px_cat_g1v2 t
    UNION ALL SELECT 'silver', 'crm_cust_info', to_json(t) FROM silver_customers t
    UNION ALL SELECT 'silver', 'crm_prd_info', to_json(t) FROM silver_products t
    UNION ALL SELECT 'silver', 'crm_sales_details', to_json(t) FROM silver_sales t
    UNION ALL SELECT 'silver', 'erp_cust_az12', to_json(t) FROM silver_demographics t
    UNION ALL SELECT 'silver', 'erp_loc_a101', to_json(t) FROM silver_locations t
    UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', to_json(t) FROM silver_categories t
    UNION ALL SELECT 'gold', 'dim_customer', to_json(t) FROM dim_customer t
    UNION ALL SELECT 'gold', 'dim_product', to_json(t) FROM dim_product t
    UNION ALL SELECT 'gold', 'fact_sales', to_json(t) FROM fact_sales t
)
SELECT layer, table_name, column_name, ordinal, data_type, record IS NOT NULL AS is_row,
    json_extract_string(record, column_name) AS value
FROM declared_columns LEFT JOIN cells USING (layer, table_name)
