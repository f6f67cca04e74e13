-- Text columns of the raw tables holding values over 50 characters.
SELECT * FROM (
SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, count(*) FILTER (WHERE length(cst_key) > 50) AS violations, CAST(max(length(cst_key)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, count(*) FILTER (WHERE length(cst_firstname) > 50) AS violations, CAST(max(length(cst_firstname)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, count(*) FILTER (WHERE length(cst_lastname) > 50) AS violations, CAST(max(length(cst_lastname)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL SELECT 'crm_cust_info' AS table_name, 'cst_material_status' AS column_name, count(*) FILTER (WHERE length(cst_material_status) > 50) AS violations, CAST(max(length(cst_material_status)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, count(*) FILTER (WHERE length(cst_gndr) > 50) AS violations, CAST(max(length(cst_gndr)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, count(*) FILTER (WHERE length(prd_key) > 50) AS violations, CAST(max(length(prd_key)) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, count(*) FILTER (WHERE length(prd_nm) > 50) AS violations, CAST(max(length(prd_nm)) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, count(*) FILTER (WHERE length(prd_line) > 50) AS violations, CAST(max(length(prd_line)) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, count(*) FILTER (WHERE length(sls_ord_num) > 50) AS violations, CAST(max(length(sls_ord_num)) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, count(*) FILTER (WHERE length(sls_prd_key) > 50) AS violations, CAST(max(length(sls_prd_key)) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, count(*) FILTER (WHERE length(cid) > 50) AS violations, CAST(max(length(cid)) AS INTEGER) AS max_length FROM erp_cust_az12
UNION ALL SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, count(*) FILTER (WHERE length(gen) > 50) AS violations, CAST(max(length(gen)) AS INTEGER) AS max_length FROM erp_cust_az12
UNION ALL SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name, count(*) FILTER (WHERE length(cid) > 50) AS violations, CAST(max(length(cid)) AS INTEGER) AS max_length FROM erp_loc_a101
UNION ALL SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, count(*) FILTER (WHERE length(cntry) > 50) AS violations, CAST(max(length(cntry)) AS INTEGER) AS max_length FROM erp_loc_a101
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE length(id) > 50) AS violations, CAST(max(length(id)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, count(*) FILTER (WHERE length(cat) > 50) AS violations, CAST(max(length(cat)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, count(*) FILTER (WHERE length(subcat) > 50) AS violations, CAST(max(length(subcat)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, count(*) FILTER (WHERE length(maintenance) > 50) AS violations, CAST(max(length(maintenance)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2
) WHERE violations > 0
