SELECT
    CASE
        WHEN sls_sales IS NULL THEN 'missing'
        WHEN sls_sales < 1 THEN 'not_positive'
        WHEN sls_quantity IS NULL OR sls_price IS NULL THEN 'unchecked'
        WHEN sls_sales = abs(sls_price::BIGINT) * sls_quantity THEN 'ok'
        ELSE 'mismatch'
    END AS amount_case,
    coalesce(['negative', 'zero', 'ok'][sign(sls_price) + 2], 'missing') AS price_case,
    count(*) AS line_count,
    count(*) FILTER (sales_amount IS DISTINCT FROM sls_sales) AS amounts_changed,
    count(*) FILTER (price IS DISTINCT FROM sls_price) AS prices_changed,
    coalesce(sum(sls_sales), 0)::BIGINT AS raw_amount,
    coalesce(sum(sales_amount), 0)::BIGINT AS clean_amount
FROM loaded_sales_lines
GROUP BY ALL
