-- Every data line of the archive with its fields and, if it is bad, the reason and the leftmost column at fault.
WITH layouts (feed, layout) AS (
    VALUES
        ('crm_cust_info', 'cst_id:id cst_key cst_firstname cst_lastname cst_marital_status cst_gndr '
            || 'cst_create_date:day'),
        ('crm_prd_info', 'prd_id:id prd_key prd_nm prd_cost:int prd_line prd_start_dt:time prd_end_dt:time'),
        ('crm_sales_details', 'sls_ord_num sls_prd_key sls_cust_id:id sls_order_dt:int sls_ship_dt:int '
            || 'sls_due_dt:int sls_sales:int sls_quantity:int sls_price:int'),
        ('erp_cust_az12', 'cid bdate:day gen'),
        ('erp_loc_a101', 'cid cntry'),
        ('erp_px_cat_g1v2', 'id cat subcat maintenance')
), cut AS (
    SELECT feed, file_name, line_no, line_text, string_split(layout, ' ') AS declared,
        string_split(regexp_replace(line_text, '\r$', ''), ',') AS fields
    FROM extract_lines JOIN layouts USING (feed)
    WHERE line_no > 1
), cells AS (
    SELECT file_name, line_no, generate_subscripts(fields, 1) AS ordinal, unnest(fields) AS field,
        string_split(unnest(declared), ':') AS spec
    FROM cut
    WHERE len(fields) = len(declared)
), faults AS (
    SELECT file_name, line_no, arg_min(spec, ordinal) AS spec
    FROM cells
    WHERE field <> '' AND NOT CASE spec[2]
        WHEN 'id' THEN regexp_full_match(field, ' *[+-]?[0-9]+ *') AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN 'int' THEN regexp_full_match(field, ' *[+-]?[0-9]+ *') AND try_cast(field AS INT) IS NOT NULL
        WHEN 'day' THEN regexp_full_match(field, '\d{4}-\d\d-\d\d') AND field >= '0001'
            AND try_cast(field AS DATE) IS NOT NULL
        WHEN 'time' THEN regexp_full_match(field, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND field >= '0001' AND try_cast(field[:10] AS DATE) IS NOT NULL
        ELSE length(field) <= 50
    END
    GROUP BY ALL
)
SELECT feed, file_name, line_no, line_text, [nullif(field, '') FOR field IN fields] AS fields,
    CASE
        WHEN len(cut.fields) <> len(declared) THEN 'field_count'
        WHEN spec[2] IN ('id', 'int') THEN 'bad_integer'
        WHEN spec[2] IN ('day', 'time') THEN 'bad_date'
        WHEN spec IS NOT NULL THEN 'too_long'
    END AS reason,
    spec[1] AS column_name
FROM cut LEFT JOIN faults USING (file_name, line_no)
