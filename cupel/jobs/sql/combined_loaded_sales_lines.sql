SELECT *
FROM (
    SELECT 1 AS business_unit, * FROM {{ SELECT * FROM loaded_sales_lines }}
    UNION ALL BY NAME SELECT 2 AS business_unit, * FROM {{
        -- Bronze comes from the extract files.
        SELECT * FROM loaded_sales_lines
    }}
)
