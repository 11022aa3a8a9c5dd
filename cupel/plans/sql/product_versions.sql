-- Product versions before and after the updates are merged, with cleaned values beside the raw ones.
WITH sent AS (
    SELECT * EXCLUDE (received_at)
    FROM crm_prd_updates
    WHERE prd_id IS NOT NULL AND greatest(length(prd_key), length(prd_nm), length(prd_line), 0) <= 50
    QUALIFY 1 = row_number() OVER (
        PARTITION BY prd_id
        ORDER BY received_at DESC, prd_key NULLS FIRST, prd_nm NULLS FIRST, prd_cost NULLS FIRST,
            prd_line NULLS FIRST, prd_start_dt NULLS FIRST, prd_end_dt NULLS FIRST
    )
), states AS (
    SELECT false AS merged, * FROM crm_prd_info
    UNION ALL SELECT true, * FROM crm_prd_info ANTI JOIN sent USING (prd_id)
    UNION ALL SELECT true, * FROM sent
)
SELECT *,
    translate(trim(prd_key[:5], ' '), '-', '_') AS category_id,
    trim(prd_key[7:], ' ') AS product_number,
    coalesce(prd_cost, 0) AS cost,
    coalesce(
        MAP {'m': 'Mountain', 'r': 'Road', 's': 'Other Sales', 't': 'Touring'}[lower(trim(prd_line, ' '))], 'N/A'
    ) AS product_line,
    prd_start_dt::DATE AS start_date,
    if(prd_start_dt > prd_end_dt, lead(prd_start_dt::DATE) OVER history - 1, prd_end_dt::DATE) AS end_date
FROM states
WINDOW history AS (
    PARTITION BY merged, upper(rtrim(prd_key, ' '))
    ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST, prd_nm NULLS FIRST,
        prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST
)
