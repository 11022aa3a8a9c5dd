SELECT product_key, product_id, product_number, category, cost, start_date,
    (SELECT min(product_key) FROM product_dimensions WHERE NOT merged AND product_id = later.product_id) AS previous_key
FROM product_dimensions later
WHERE merged
