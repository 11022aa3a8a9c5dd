SELECT * FROM main.crm_prd_updates WHERE received_at < TIMESTAMP '2025-01-15'
