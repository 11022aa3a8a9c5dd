WITH records AS (
    SELECT 'crm_cust_updates' AS feed, to_json(t) AS record
    FROM (SELECT * FROM crm_cust_info UNION ALL BY NAME SELECT * FROM crm_cust_updates) t
    UNION ALL
    SELECT 'crm_prd_updates', to_json(t)
    FROM (SELECT * FROM crm_prd_info UNION ALL BY NAME SELECT * FROM crm_prd_updates) t
    UNION ALL
    SELECT 'crm_sales_updates', to_json(t)
    FROM (SELECT * FROM crm_sales_details UNION ALL BY NAME SELECT * FROM crm_sales_updates) t
), targets (feed, table_name) AS (
    VALUES ('crm_cust_updates', 'crm_cust_info'), ('crm_prd_updates', 'crm_prd_info'),
        ('crm_sales_updates', 'crm_sales_details')
), cells AS (
    SELECT feed, column_name, json_extract_string(record, 'received_at') IS NOT NULL AS is_new,
        if(record IS NULL, NULL, json_extract_string(record, column_name) IS NULL)::INT AS is_null
    FROM targets JOIN declared_columns USING (table_name) LEFT JOIN records USING (feed)
    WHERE layer = 'bronze'
), shares AS (
    SELECT feed, column_name, nullif(count(is_null) FILTER (NOT is_new), 0) AS stored_rows,
        nullif(count(is_null) FILTER (is_new), 0) AS delivered_rows,
        sum(is_null) FILTER (NOT is_new) / stored_rows AS stored_null_share,
        sum(is_null) FILTER (is_new) / delivered_rows AS delivered_null_share, sum(is_null) / count(*) AS pooled
    FROM cells
    GROUP BY feed, column_name
)
SELECT feed, column_name, stored_null_share, delivered_null_share,
    (delivered_null_share - stored_null_share)
        / nullif(sqrt(pooled * (1 - pooled) * (1 / stored_rows + 1 / delivered_rows)), 0) AS z_score,
    coalesce(abs(z_score) > 4, false) AS drifted
FROM shares
