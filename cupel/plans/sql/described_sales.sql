-- Fact rows with every attribute of their dimension rows.
SELECT * FROM fact_sales LEFT JOIN dim_customer USING (customer_key) LEFT JOIN dim_product USING (product_key)
