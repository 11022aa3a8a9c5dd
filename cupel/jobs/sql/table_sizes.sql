-- The rows of every table and view.
SELECT layer, table_name, row_count FROM column_profiles WHERE ordinal = 1
