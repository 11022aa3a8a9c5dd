WITH held AS (
    SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_cust_id AS customer_id,
        sale.received_at AS sale_received_at,
        (
            SELECT min(record.received_at)
            FROM crm_cust_updates record
            WHERE record.cst_id = sls_cust_id AND record.received_at <= sale.received_at + INTERVAL 24 HOUR
        ) AS customer_received_at
    FROM crm_sales_updates sale
    WHERE sls_cust_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_cust_info WHERE cst_id = sls_cust_id)
)
SELECT *, CASE
    WHEN customer_received_at IS NULL THEN 'orphan'
    WHEN customer_received_at > sale_received_at THEN 'waited'
    ELSE 'known'
END AS status
FROM held
