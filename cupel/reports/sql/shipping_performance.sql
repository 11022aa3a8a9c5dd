WITH markets AS (
    SELECT country, date_trunc('month', order_date)::DATE AS order_month, count(*) AS shipped_rows,
        list_sort(list(shipping_date - order_date)) AS waits, count(*) FILTER (shipping_date > due_date) AS late
    FROM described_sales
    WHERE shipping_date >= order_date
    GROUP BY ALL
)
SELECT country, order_month, shipped_rows, list_avg(waits) AS mean_days,
    waits[(shipped_rows * 50 + 99) // 100]::INT AS median_days, waits[(shipped_rows * 95 + 99) // 100]::INT AS p95_days,
    late AS shipped_after_due
FROM markets
