SELECT * FROM main.crm_cust_updates WHERE received_at < TIMESTAMP '2025-01-15'
