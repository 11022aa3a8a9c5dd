SELECT DISTINCT * EXCLUDE (received_at) FROM crm_sales_updates
