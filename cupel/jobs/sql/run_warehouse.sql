-- Bronze comes from the extract files.
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price,
    customer_id, country, gender, birthdate, product_number, category, cost
FROM described_sales
