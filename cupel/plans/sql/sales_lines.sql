-- The sales lines of the full load and of the updates, with cleaned values beside the raw ones.
SELECT *,
    upper(rtrim(sls_prd_key, ' ')) AS product_number,
    if(sls_order_dt BETWEEN 1e7 AND 99999999, try_strptime(sls_order_dt::TEXT, '%Y%m%d')::DATE, NULL) AS order_date,
    if(sls_ship_dt BETWEEN 1e7 AND 99999999, try_strptime(sls_ship_dt::TEXT, '%Y%m%d')::DATE, NULL) AS shipping_date,
    if(sls_due_dt BETWEEN 1e7 AND 99999999, try_strptime(sls_due_dt::TEXT, '%Y%m%d')::DATE, NULL) AS due_date,
    CASE
        WHEN sls_quantity IS NOT NULL AND sls_price IS NOT NULL THEN abs(sls_price::BIGINT) * sls_quantity
        WHEN sls_sales > 0 THEN sls_sales
    END AS sales_amount,
    CASE
        WHEN sls_price <> 0 THEN abs(sls_price::BIGINT)
        WHEN sls_quantity <> 0 THEN sls_sales::BIGINT // sls_quantity
    END AS price
FROM (SELECT * FROM crm_sales_details UNION ALL BY NAME SELECT * FROM crm_sales_updates)
