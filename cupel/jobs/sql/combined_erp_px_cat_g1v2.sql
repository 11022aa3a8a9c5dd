SELECT * EXCLUDE (business_unit)
FROM (
    SELECT 1 AS business_unit, * FROM {{ SELECT * FROM main.erp_px_cat_g1v2 }}
    UNION ALL BY NAME SELECT 2 AS business_unit, * FROM {{
        -- Bronze comes from the extract files.
        SELECT * FROM erp_px_cat_g1v2
    }}
)
QUALIFY upper(rtrim(id, ' ')) IS NULL OR business_unit = min(business_unit) OVER (PARTITION BY upper(rtrim(id, ' ')))
