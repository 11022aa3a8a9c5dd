WITH seen (column_name, raw_value, labels, kept) AS (
    SELECT 'cst_marital_status', cst_marital_status, MAP {'m': 'Married', 's': 'Single'}, 'N/A' FROM crm_cust_info
    UNION ALL SELECT 'cst_gndr', cst_gndr, MAP {'f': 'Female', 'm': 'Male'}, 'N/A' FROM crm_cust_info
    UNION ALL SELECT 'prd_line', prd_line, MAP {'m': 'Mountain', 'r': 'Road', 's': 'Other Sales', 't': 'Touring'}, 'N/A'
        FROM crm_prd_info
    UNION ALL SELECT 'gen', gen, MAP {'f': 'Female', 'm': 'Male'}, trim(gen, ' ') FROM erp_cust_az12
    UNION ALL SELECT 'cntry', cntry, MAP {'de': 'Germany', 'us': 'United States', 'usa': 'United States'}, cntry
        FROM erp_loc_a101
), labelled AS (
    SELECT *, labels[lower(trim(raw_value, ' '))] AS label,
        regexp_full_match(coalesce(raw_value, ''), ' *') AS is_blank
    FROM seen
)
SELECT column_name, raw_value, if(is_blank, 'N/A', coalesce(label, kept)) AS clean_value,
    CASE WHEN is_blank THEN 'missing' WHEN label IS NULL THEN 'unmapped' ELSE 'mapped' END AS outcome,
    count(*) AS row_count
FROM labelled
GROUP BY ALL
