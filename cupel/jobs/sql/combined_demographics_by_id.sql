SELECT * EXCLUDE (business_unit)
FROM (
    SELECT 1 AS business_unit, * FROM {{ SELECT * FROM demographics_by_id }}
    UNION ALL BY NAME SELECT 2 AS business_unit, * FROM {{
        -- Bronze comes from the extract files.
        SELECT * FROM demographics_by_id
    }}
)
QUALIFY cst_id IS NULL OR business_unit = min(business_unit) OVER (PARTITION BY cst_id)
