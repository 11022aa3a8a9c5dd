SELECT cid[-10:] AS cid,
    coalesce(
        MAP {'de': 'Germany', 'us': 'United States', 'usa': 'United States', '': 'N/A'}[lower(trim(cntry, ' '))],
        cntry, 'N/A'
    ) AS cntry,
    TIMESTAMP '2025-01-01' AS dwh_create_date
FROM erp_loc_a101
