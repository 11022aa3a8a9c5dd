WITH listed AS (
    SELECT cst_id, min(requested_at) AS requested_at FROM erasure_requests WHERE cst_id IS NOT NULL GROUP BY cst_id
), erased_cids AS (
    SELECT DISTINCT cid, true AS erased FROM (
        SELECT cid, unnest(regexp_extract_all(cid, '[0-9]+')) AS digits
        FROM (SELECT cid FROM erp_cust_az12 UNION SELECT cid FROM erp_loc_a101)
    ) WHERE try_cast(digits AS BIGINT) IN (SELECT cst_id FROM listed)
), erp AS (
    SELECT is_person,
        if(regexp_full_match(cid[-10:], ' *[+-]?[0-9]+ *'), try_cast(cid[-10:] AS BIGINT), NULL) AS cst_id,
        if(erased OR bdate > DATE '2025-01-01', NULL, bdate) AS birthdate,
        if(erased, 'N/A', coalesce(
            MAP {'f': 'Female', 'm': 'Male', '': 'N/A'}[lower(trim(gen, ' '))], trim(gen, ' '), 'N/A')) AS erp_gender,
        if(erased, 'N/A', coalesce(
            MAP {'de': 'Germany', 'us': 'United States', 'usa': 'United States', '': 'N/A'}[lower(trim(cntry, ' '))],
            cntry, 'N/A')) AS country
    FROM (
        SELECT true AS is_person, * FROM erp_cust_az12 UNION ALL BY NAME SELECT false AS is_person, * FROM erp_loc_a101
    ) LEFT JOIN erased_cids USING (cid)
), members AS (
    SELECT cst_id, if(requested_at IS NULL, cst_key, NULL) AS customer_number,
        if(requested_at IS NULL, cst_firstname, NULL) AS first_name,
        if(requested_at IS NULL, cst_lastname, NULL) AS last_name, country,
        if(requested_at IS NULL, cst_marital_status, 'N/A') AS marital_status,
        coalesce(if(requested_at IS NULL, nullif(cst_gndr, 'N/A'), NULL), erp_gender, 'N/A') AS gender, birthdate,
        cst_create_date AS create_date
    FROM upsert_customers
    LEFT JOIN listed USING (cst_id)
    LEFT JOIN (SELECT cst_id, birthdate, erp_gender FROM erp WHERE is_person) USING (cst_id)
    LEFT JOIN (SELECT cst_id, country FROM erp WHERE NOT is_person) USING (cst_id)
), numbered AS (
    SELECT row_number() OVER (ORDER BY cst_id, country NULLS FIRST, gender, birthdate NULLS FIRST) AS customer_key, *
    FROM members
), hits AS (
    SELECT customer_id AS cst_id, count(*) FILTER (in_bronze) AS bronze, count(*) FILTER (NOT in_bronze) AS quarantine
    FROM erasure_hits GROUP BY ALL
), spending AS (
    SELECT sls_cust_id AS cst_id, sum(sales_amount)::BIGINT AS spent
    FROM loaded_sales_lines line LEFT JOIN dim_product product ON upper(product.product_number) = line.product_number
    GROUP BY ALL
)
SELECT customer_key, cst_id AS customer_id, customer_number, first_name, last_name, country, marital_status, gender,
    birthdate, create_date, requested_at, coalesce(bronze, 0) AS bronze_rows,
    coalesce(quarantine, 0) AS quarantine_rows, if(customer_key IS NULL, 0, coalesce(spent, 0)) AS sales_amount
FROM numbered FULL JOIN listed USING (cst_id) LEFT JOIN hits USING (cst_id) LEFT JOIN spending USING (cst_id)
