SELECT cid[-10:] AS cid, if(bdate <= DATE '2025-01-01', bdate, NULL) AS bdate,
    coalesce(MAP {'f': 'Female', 'm': 'Male', '': 'N/A'}[lower(trim(gen, ' '))], trim(gen, ' '), 'N/A') AS gen,
    TIMESTAMP '2025-01-01' AS dwh_create_date
FROM erp_cust_az12
