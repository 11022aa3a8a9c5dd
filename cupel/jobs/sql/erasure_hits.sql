-- One row per bronze or quarantined row and requested id that it names.
WITH mentions AS (
    SELECT received_at IS NULL OR (cst_id IS NOT NULL AND fits) AS in_bronze, cst_id, cst_key AS text
    FROM customer_records
    UNION ALL SELECT true, NULL, cid FROM erp_cust_az12
    UNION ALL SELECT true, NULL, cid FROM erp_loc_a101
    UNION ALL SELECT false, NULL, line_text FROM split_rejects
    WHERE feed IN ('crm_cust_info', 'erp_cust_az12', 'erp_loc_a101')
), named AS (
    SELECT in_bronze, unnest(if(cst_id IS NOT NULL, [cst_id],
        list_distinct([try_cast(digits AS BIGINT) FOR digits IN regexp_extract_all(text, '[0-9]+')]))) AS customer_id
    FROM mentions
)
SELECT * FROM named WHERE customer_id IN (SELECT cst_id FROM erasure_requests)
