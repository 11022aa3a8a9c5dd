SELECT table_name, column_name, row_count, null_count, distinct_count FROM column_profiles WHERE layer = 'silver'
