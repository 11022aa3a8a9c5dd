-- How every column of every table and view is filled.
SELECT layer, table_name, column_name, ordinal, data_type,
    count(*) FILTER (is_row) AS row_count,
    count(*) FILTER (is_row AND value IS NULL) AS null_count,
    count(DISTINCT value) AS distinct_count,
    if(data_type = 'string', count(*) FILTER (regexp_full_match(value, ' *')), NULL) AS blank_count,
    if(data_type = 'string', count(*) FILTER (trim(value, ' ') NOT IN ('', value)), NULL) AS padded_count,
    if(data_type = 'string', max(length(value)), NULL)::INT AS max_length
FROM stored_cells
GROUP BY layer, table_name, column_name, ordinal, data_type
