SELECT * EXCLUDE (business_unit)
FROM (
    SELECT 1 AS business_unit, * FROM {{ SELECT * FROM product_versions }}
    UNION ALL BY NAME SELECT 2 AS business_unit, * FROM {{
        -- Bronze comes from the extract files.
        SELECT * FROM product_versions
    }}
)
QUALIFY upper(product_number) IS NULL OR business_unit = min(business_unit) OVER (PARTITION BY upper(product_number))
