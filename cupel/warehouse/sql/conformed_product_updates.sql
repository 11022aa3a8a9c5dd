SELECT prd_id, prd_key, prd_nm, prd_line, prd_cost, prd_start_dt::DATE AS prd_start_dt, prd_end_dt::DATE AS prd_end_dt,
    CASE
        WHEN length(prd_key) > 50 THEN 'prd_key'
        WHEN length(prd_nm) > 50 THEN 'prd_nm'
        WHEN length(prd_line) > 50 THEN 'prd_line'
    END AS too_wide
FROM crm_prd_updates
