-- Rows with a NULL business key per raw table and key column.
SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, count(*) FILTER (WHERE cst_id IS NULL) AS null_rows, count(*) AS rows FROM crm_cust_info
UNION ALL SELECT 'crm_prd_info', 'prd_id', count(*) FILTER (WHERE prd_id IS NULL), count(*) FROM crm_prd_info
UNION ALL SELECT 'crm_prd_info', 'prd_key', count(*) FILTER (WHERE prd_key IS NULL), count(*) FROM crm_prd_info
UNION ALL SELECT 'crm_sales_details', 'sls_ord_num', count(*) FILTER (WHERE sls_ord_num IS NULL), count(*) FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details', 'sls_cust_id', count(*) FILTER (WHERE sls_cust_id IS NULL), count(*) FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details', 'sls_prd_key', count(*) FILTER (WHERE sls_prd_key IS NULL), count(*) FROM crm_sales_details
UNION ALL SELECT 'erp_cust_az12', 'cid', count(*) FILTER (WHERE cid IS NULL), count(*) FROM erp_cust_az12
UNION ALL SELECT 'erp_loc_a101', 'cid', count(*) FILTER (WHERE cid IS NULL), count(*) FROM erp_loc_a101
UNION ALL SELECT 'erp_px_cat_g1v2', 'id', count(*) FILTER (WHERE id IS NULL), count(*) FROM erp_px_cat_g1v2
