WITH source AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS source_rows,
        coalesce(sum(sls_sales), 0)::BIGINT AS bronze_amount, coalesce(sum(sales_amount), 0)::BIGINT AS silver_amount
    FROM loaded_sales_lines
    GROUP BY ALL
), gold AS (
    SELECT date_trunc('month', order_date)::DATE AS gold_month, count(*) AS gold_rows,
        coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount,
        coalesce(sum(sales_amount) FILTER (customer_key IS NULL OR product_key IS NULL), 0)::BIGINT AS orphan_amount
    FROM fact_sales
    GROUP BY ALL
)
SELECT order_month, source_rows, gold_rows, bronze_amount, silver_amount, gold_amount, orphan_amount,
    silver_amount - bronze_amount AS repair_delta, gold_amount - silver_amount AS join_delta
FROM source JOIN gold ON order_month IS NOT DISTINCT FROM gold_month
