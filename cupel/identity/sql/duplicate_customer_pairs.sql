WITH persons AS (
    SELECT cst_id, lower(cst_firstname) AS first_name, lower(cst_lastname) AS last_name, min(bdate) AS birthdate
    FROM integrated_customers
    WHERE cst_firstname <> '' AND cst_lastname <> ''
    GROUP BY ALL
), compared AS (
    SELECT a.cst_id AS customer_id_a, b.cst_id AS customer_id_b, birthdate, a.last_name AS one, b.last_name AS other
    FROM persons a JOIN persons b USING (birthdate, first_name)
    WHERE a.cst_id < b.cst_id
)
-- DuckDB's levenshtein counts bytes, so the one edit is looked for at every character instead.
SELECT customer_id_a, customer_id_b, birthdate, (one <> other)::INT AS name_distance
FROM compared
WHERE list_bool_or([
    one[:i] = other[:i] AND (one[i + 2:] IN (other[i + 1:], other[i + 2:]) OR one[i + 1:] = other[i + 2:])
    FOR i IN range(length(one) + 1)
])
