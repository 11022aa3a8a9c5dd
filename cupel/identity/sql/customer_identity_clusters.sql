WITH RECURSIVE numbers AS (
    SELECT DISTINCT cst_id, nullif(upper(trim(cst_key, ' ')), '') AS number FROM crm_cust_info WHERE cst_id IS NOT NULL
), links AS (
    SELECT a.cst_id AS one, b.cst_id AS other FROM numbers a JOIN numbers b USING (number)
), reach (cst_id, reached) AS (
    SELECT cst_id, cst_id FROM numbers
    UNION SELECT cst_id, other FROM reach JOIN links ON one = reached
)
SELECT cst_id, min(reached) AS master_id, count(DISTINCT reached) AS cluster_size FROM reach GROUP BY ALL
