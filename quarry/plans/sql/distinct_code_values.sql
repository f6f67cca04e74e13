-- Each exact raw value of the coded columns with its frequency.
SELECT 'crm_cust_info' AS table_name, 'cst_material_status' AS column_name, cst_material_status AS value, count(*) AS rows FROM crm_cust_info GROUP BY 3
UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr, count(*) FROM crm_cust_info GROUP BY 3
UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line, count(*) FROM crm_prd_info GROUP BY 3
UNION ALL SELECT 'erp_cust_az12', 'gen', gen, count(*) FROM erp_cust_az12 GROUP BY 3
UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry, count(*) FROM erp_loc_a101 GROUP BY 3
