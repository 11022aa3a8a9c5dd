SELECT cst_id,
    arg_min(cst_key, place) FILTER (trim(cst_key, ' ') <> '') AS cst_key,
    arg_min(first_name, place) FILTER (first_name <> '') AS cst_firstname,
    arg_min(last_name, place) FILTER (last_name <> '') AS cst_lastname,
    coalesce(arg_min(marital_status, place) FILTER (marital_status <> 'N/A'), 'N/A') AS cst_marital_status,
    coalesce(arg_min(gender, place) FILTER (gender <> 'N/A'), 'N/A') AS cst_gndr,
    min(cst_create_date) AS first_seen, max(cst_create_date) AS last_seen, count(*) AS record_count
FROM ranked_customer_records
GROUP BY cst_id
