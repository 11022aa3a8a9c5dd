-- The columns of every table and view. A column without a type is text.
WITH layouts (layers, table_name, layout) AS (
    VALUES
        ('bronze silver', 'crm_cust_info', 'cst_id:bigint cst_key cst_firstname cst_lastname cst_marital_status '
            || 'cst_gndr cst_create_date:date'),
        ('bronze', 'crm_prd_info', 'prd_id:bigint prd_key prd_nm prd_cost:int prd_line '
            || 'prd_start_dt:timestamp_ntz prd_end_dt:timestamp_ntz'),
        ('silver', 'crm_prd_info', 'prd_id:bigint cat_id prd_key prd_nm prd_cost:int prd_line '
            || 'prd_start_dt:date prd_end_dt:date'),
        ('bronze', 'crm_sales_details', 'sls_ord_num sls_prd_key sls_cust_id:bigint sls_order_dt:int '
            || 'sls_ship_dt:int sls_due_dt:int sls_sales:int sls_quantity:int sls_price:int'),
        ('silver', 'crm_sales_details', 'sls_ord_num sls_prd_key sls_cust_id:bigint sls_order_dt:date '
            || 'sls_ship_dt:date sls_due_dt:date sls_sales:bigint sls_quantity:int sls_price:bigint'),
        ('bronze silver', 'erp_cust_az12', 'cid bdate:date gen'),
        ('bronze silver', 'erp_loc_a101', 'cid cntry'),
        ('bronze silver', 'erp_px_cat_g1v2', 'id cat subcat maintenance'),
        ('gold', 'dim_customer', 'customer_key:bigint customer_id:bigint customer_number first_name last_name '
            || 'country marital_status gender birthdate:date create_date:date'),
        ('gold', 'dim_product', 'product_key:bigint product_id:bigint product_number product_name category_id '
            || 'category subcategory cost:int product_line maintenance start_date:date'),
        ('gold', 'fact_sales', 'order_number product_key:bigint customer_key:bigint order_date:date '
            || 'shipping_date:date due_date:date sales_amount:bigint quantity:int price:bigint')
), lists AS (
    SELECT layer, table_name,
        string_split(layout || if(layer = 'silver', ' dwh_create_date:timestamp_ntz', ''), ' ') AS specs
    FROM (SELECT *, unnest(string_split(layers, ' ')) AS layer FROM layouts)
)
SELECT layer, table_name, spec[1] AS column_name, ordinal::INT AS ordinal, coalesce(spec[2], 'string') AS data_type
FROM (SELECT *, generate_subscripts(specs, 1) AS ordinal, string_split(unnest(specs), ':') AS spec FROM lists)
