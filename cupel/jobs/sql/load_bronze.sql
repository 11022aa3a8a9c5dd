SELECT feed, file_name, count(line_no) AS data_lines, count(reason) AS bad_lines,
    if(bad_lines > 10, 'refused', 'loaded') AS status, if(bad_lines > 10, 0, data_lines - bad_lines) AS loaded_rows
FROM (SELECT DISTINCT feed, file_name FROM extract_lines) LEFT JOIN judged_lines USING (feed, file_name)
GROUP BY feed, file_name
