WITH counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS orders FROM basket_items)
SELECT a.item AS product_a, b.item AS product_b, count(*) AS pair_orders, a.orders AS orders_a, b.orders AS orders_b,
    count(*) / a.orders AS confidence,
    count(*) * (SELECT count(DISTINCT basket) FROM basket_items) / (a.orders * b.orders) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.orders, b.orders
HAVING count(*) >= 3
