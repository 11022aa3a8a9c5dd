WITH RECURSIVE grown (basket, products) AS (
    SELECT basket, [item] FROM basket_items
    UNION ALL
    SELECT basket, list_append(products, item)
    FROM grown JOIN basket_items USING (basket)
    WHERE item > products[-1]
    QUALIFY count(*) OVER (PARTITION BY grown.products, item) >= 10
)
SELECT products, len(products)::INT AS set_size, count(*) AS orders FROM grown WHERE len(products) > 1 GROUP BY ALL
