-- The sales lines of the full load, with cleaned values beside the raw ones.
SELECT * FROM sales_lines WHERE received_at IS NULL
