SELECT fields[1] AS cid, fields[2] AS cntry FROM loaded_lines WHERE feed = 'erp_loc_a101'
