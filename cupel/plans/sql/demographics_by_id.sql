-- Silver demographics under the customer id that their text id spells, if any.
SELECT if(regexp_full_match(cid, ' *[+-]?[0-9]+ *'), try_cast(cid AS BIGINT), NULL) AS cst_id, bdate, gen
FROM silver_demographics
