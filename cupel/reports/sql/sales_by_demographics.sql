WITH aged AS (
    SELECT *,
        year(order_date) - year(birthdate) - (strftime(order_date, '%m%d') < strftime(birthdate, '%m%d'))::INT AS age
    FROM described_sales
    WHERE customer_key IS NOT NULL
)
SELECT gender, marital_status, if(age >= 0, age // 10 * 10, NULL)::INT AS age_decade, category, count(*) AS fact_rows,
    count(DISTINCT customer_id) AS customers, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM aged
GROUP BY ALL
