SELECT layer, table_name, column_name, ordinal, data_type, if(layer = 'bronze', row_count, 0) AS row_count
FROM column_profiles
WHERE layer <> 'gold'
