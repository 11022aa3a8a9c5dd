WITH suffixes AS (
    SELECT source_table, cid[-5:] AS suffix, count(DISTINCT cid[-10:]) AS id_count, count(*) AS row_count
    FROM (
        SELECT 'erp_cust_az12' AS source_table, cid FROM erp_cust_az12
        UNION ALL SELECT 'erp_loc_a101', cid FROM erp_loc_a101
    )
    GROUP BY ALL
    HAVING id_count > 1
)
SELECT *
FROM suffixes
LEFT JOIN (SELECT DISTINCT cst_id AS customer_id FROM crm_cust_info)
    ON customer_id = if(regexp_full_match(suffix, ' *[+-]?[0-9]+ *'), try_cast(suffix AS BIGINT), NULL)
