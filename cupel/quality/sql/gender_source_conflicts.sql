SELECT cst_gndr AS crm_gender, gen AS erp_gender, gender AS resolved_gender,
    gen IS NOT NULL AND lower(gen) <> lower(cst_gndr) AND 'n/a' NOT IN (lower(gen), lower(cst_gndr)) AS in_conflict,
    count(DISTINCT cst_id) AS customers
FROM preferred_genders
GROUP BY ALL
