SELECT * FROM main.crm_sales_updates WHERE received_at < TIMESTAMP '2025-01-15'
