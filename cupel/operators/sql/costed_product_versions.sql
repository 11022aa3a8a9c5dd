SELECT prd_id, prd_key, coalesce(prd_cost, 0) AS prd_cost FROM crm_prd_info
