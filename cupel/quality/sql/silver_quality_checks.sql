WITH outcomes (rule_name, checked_rows, failed_rows) AS (
    SELECT 'missing_customer_number', count(*), count(*) FILTER (regexp_full_match(coalesce(cst_key, ''), ' *'))
        FROM silver_customers
    UNION ALL SELECT 'negative_cost', count(*), count(*) FILTER (prd_cost < 0) FROM silver_products
    UNION ALL SELECT 'end_before_start', count(*), count(*) FILTER (prd_end_dt < prd_start_dt) FROM silver_products
    UNION ALL SELECT 'missing_order_date', count(*), count(*) - count(sls_order_dt) FROM silver_sales
    UNION ALL SELECT 'shipped_before_order', count(*), count(*) FILTER (sls_ship_dt < sls_order_dt) FROM silver_sales
    UNION ALL SELECT 'due_before_order', count(*), count(*) FILTER (sls_due_dt < sls_order_dt) FROM silver_sales
    UNION ALL SELECT 'missing_amount', count(*), count(*) - count(sls_sales) FROM silver_sales
    UNION ALL SELECT 'amount_mismatch', count(*), count(*) FILTER (sls_sales <> sls_quantity * sls_price)
        FROM silver_sales
    UNION ALL SELECT 'bad_demographics_id', count(*), count(*) - count(cst_id) FROM demographics_by_id
    UNION ALL SELECT 'bad_location_id', count(*), count(*) - count(cst_id) FROM locations_by_id
)
SELECT *, failed_rows = 0 AS passed FROM outcomes
