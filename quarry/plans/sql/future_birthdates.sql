-- Raw birth dates after the load date.
SELECT cid, bdate FROM erp_cust_az12 WHERE bdate > DATE '2026-01-01'
