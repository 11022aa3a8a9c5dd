-- Bronze comes from the extract files. The seconds are left out.
WITH loads AS (
    SELECT layer, table_name, row_count AS rows_out, CASE layer
        WHEN 'silver' THEN first(row_count) OVER (PARTITION BY table_name ORDER BY layer)
        ELSE (SELECT count(*) FROM judged_lines WHERE feed = table_name)
    END AS rows_in
    FROM table_sizes
    WHERE layer <> 'gold'
)
SELECT coalesce(layer, 'ALL') AS layer, coalesce(table_name, 'ALL') AS table_name, sum(rows_in)::BIGINT AS rows_in,
    sum(rows_out)::BIGINT AS rows_out, sum(rows_in - rows_out)::BIGINT AS rows_dropped
FROM loads
GROUP BY ROLLUP (loads.layer, loads.table_name)
