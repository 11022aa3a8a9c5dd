WITH earlier AS (
    SELECT *
    FROM (SELECT cst_id AS id, COLUMNS('^cst_[^i]')::TEXT FROM silver_customers)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS('^cst_')))
), later AS (
    SELECT *
    FROM (SELECT cst_id AS id, outcome, COLUMNS('^cst_[^i]')::TEXT FROM upsert_customers)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS('^cst_')))
)
SELECT id AS cst_id, column_name, if(outcome = 'inserted', 'insert', 'update') AS change_type, old_value, new_value
FROM later LEFT JOIN earlier USING (id, column_name)
WHERE old_value IS DISTINCT FROM new_value
