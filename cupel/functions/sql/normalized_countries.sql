SELECT *, coalesce(
    MAP {'de': 'Germany', 'us': 'United States', 'usa': 'United States', '': 'N/A'}[lower(trim(cntry, ' '))],
    cntry, 'N/A'
) AS country
FROM erp_loc_a101
