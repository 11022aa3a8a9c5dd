SELECT line.* FROM load_delimited line JOIN load_bronze USING (file_name) WHERE status = 'loaded'
