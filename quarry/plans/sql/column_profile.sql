-- Per raw table and column: rows, non-NULL values, distinct values, longest text.
SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, count(*) AS rows, count(cst_id) AS non_null, count(DISTINCT cst_id) AS distinct_values, CAST(CAST(NULL AS INTEGER) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, count(*) AS rows, count(cst_key) AS non_null, count(DISTINCT cst_key) AS distinct_values, CAST(max(length(cst_key)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, count(*) AS rows, count(cst_firstname) AS non_null, count(DISTINCT cst_firstname) AS distinct_values, CAST(max(length(cst_firstname)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, count(*) AS rows, count(cst_lastname) AS non_null, count(DISTINCT cst_lastname) AS distinct_values, CAST(max(length(cst_lastname)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL SELECT 'crm_cust_info' AS table_name, 'cst_material_status' AS column_name, count(*) AS rows, count(cst_material_status) AS non_null, count(DISTINCT cst_material_status) AS distinct_values, CAST(max(length(cst_material_status)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, count(*) AS rows, count(cst_gndr) AS non_null, count(DISTINCT cst_gndr) AS distinct_values, CAST(max(length(cst_gndr)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL SELECT 'crm_cust_info' AS table_name, 'cst_create_date' AS column_name, count(*) AS rows, count(cst_create_date) AS non_null, count(DISTINCT cst_create_date) AS distinct_values, CAST(CAST(NULL AS INTEGER) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL SELECT 'crm_prd_info' AS table_name, 'prd_id' AS column_name, count(*) AS rows, count(prd_id) AS non_null, count(DISTINCT prd_id) AS distinct_values, CAST(CAST(NULL AS INTEGER) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, count(*) AS rows, count(prd_key) AS non_null, count(DISTINCT prd_key) AS distinct_values, CAST(max(length(prd_key)) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, count(*) AS rows, count(prd_nm) AS non_null, count(DISTINCT prd_nm) AS distinct_values, CAST(max(length(prd_nm)) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL SELECT 'crm_prd_info' AS table_name, 'prd_cost' AS column_name, count(*) AS rows, count(prd_cost) AS non_null, count(DISTINCT prd_cost) AS distinct_values, CAST(CAST(NULL AS INTEGER) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, count(*) AS rows, count(prd_line) AS non_null, count(DISTINCT prd_line) AS distinct_values, CAST(max(length(prd_line)) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL SELECT 'crm_prd_info' AS table_name, 'prd_start_dt' AS column_name, count(*) AS rows, count(prd_start_dt) AS non_null, count(DISTINCT prd_start_dt) AS distinct_values, CAST(CAST(NULL AS INTEGER) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL SELECT 'crm_prd_info' AS table_name, 'prd_end_dt' AS column_name, count(*) AS rows, count(prd_end_dt) AS non_null, count(DISTINCT prd_end_dt) AS distinct_values, CAST(CAST(NULL AS INTEGER) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, count(*) AS rows, count(sls_ord_num) AS non_null, count(DISTINCT sls_ord_num) AS distinct_values, CAST(max(length(sls_ord_num)) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, count(*) AS rows, count(sls_prd_key) AS non_null, count(DISTINCT sls_prd_key) AS distinct_values, CAST(max(length(sls_prd_key)) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details' AS table_name, 'sls_cust_id' AS column_name, count(*) AS rows, count(sls_cust_id) AS non_null, count(DISTINCT sls_cust_id) AS distinct_values, CAST(CAST(NULL AS INTEGER) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details' AS table_name, 'sls_order_dt' AS column_name, count(*) AS rows, count(sls_order_dt) AS non_null, count(DISTINCT sls_order_dt) AS distinct_values, CAST(CAST(NULL AS INTEGER) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details' AS table_name, 'sls_ship_dt' AS column_name, count(*) AS rows, count(sls_ship_dt) AS non_null, count(DISTINCT sls_ship_dt) AS distinct_values, CAST(CAST(NULL AS INTEGER) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details' AS table_name, 'sls_due_dt' AS column_name, count(*) AS rows, count(sls_due_dt) AS non_null, count(DISTINCT sls_due_dt) AS distinct_values, CAST(CAST(NULL AS INTEGER) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details' AS table_name, 'sls_sales' AS column_name, count(*) AS rows, count(sls_sales) AS non_null, count(DISTINCT sls_sales) AS distinct_values, CAST(CAST(NULL AS INTEGER) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details' AS table_name, 'sls_quantity' AS column_name, count(*) AS rows, count(sls_quantity) AS non_null, count(DISTINCT sls_quantity) AS distinct_values, CAST(CAST(NULL AS INTEGER) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details' AS table_name, 'sls_price' AS column_name, count(*) AS rows, count(sls_price) AS non_null, count(DISTINCT sls_price) AS distinct_values, CAST(CAST(NULL AS INTEGER) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, count(*) AS rows, count(cid) AS non_null, count(DISTINCT cid) AS distinct_values, CAST(max(length(cid)) AS INTEGER) AS max_length FROM erp_cust_az12
UNION ALL SELECT 'erp_cust_az12' AS table_name, 'bdate' AS column_name, count(*) AS rows, count(bdate) AS non_null, count(DISTINCT bdate) AS distinct_values, CAST(CAST(NULL AS INTEGER) AS INTEGER) AS max_length FROM erp_cust_az12
UNION ALL SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, count(*) AS rows, count(gen) AS non_null, count(DISTINCT gen) AS distinct_values, CAST(max(length(gen)) AS INTEGER) AS max_length FROM erp_cust_az12
UNION ALL SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name, count(*) AS rows, count(cid) AS non_null, count(DISTINCT cid) AS distinct_values, CAST(max(length(cid)) AS INTEGER) AS max_length FROM erp_loc_a101
UNION ALL SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, count(*) AS rows, count(cntry) AS non_null, count(DISTINCT cntry) AS distinct_values, CAST(max(length(cntry)) AS INTEGER) AS max_length FROM erp_loc_a101
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, count(*) AS rows, count(id) AS non_null, count(DISTINCT id) AS distinct_values, CAST(max(length(id)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, count(*) AS rows, count(cat) AS non_null, count(DISTINCT cat) AS distinct_values, CAST(max(length(cat)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, count(*) AS rows, count(subcat) AS non_null, count(DISTINCT subcat) AS distinct_values, CAST(max(length(subcat)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, count(*) AS rows, count(maintenance) AS non_null, count(DISTINCT maintenance) AS distinct_values, CAST(max(length(maintenance)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2
