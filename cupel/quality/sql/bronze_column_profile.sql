SELECT * EXCLUDE (layer, ordinal, data_type) FROM column_profiles WHERE layer = 'bronze'
