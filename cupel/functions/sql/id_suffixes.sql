SELECT cid, cid[-5:] AS default_suffix, cid[-10:] AS full_suffix FROM erp_cust_az12
