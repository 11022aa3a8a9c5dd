-- The good lines of the files that are not refused.
SELECT feed, file_name, fields
FROM judged_lines JOIN load_bronze USING (feed, file_name)
WHERE reason IS NULL AND status = 'loaded'
