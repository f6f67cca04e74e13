-- The sixteen silver checks with their violation counts.
-- uses: silver_customers, silver_products, silver_sales, silver_demographics, silver_locations
WITH checks AS (
  SELECT 'crm_cust_info' AS table_name, 'duplicate_id' AS check_name, (SELECT count(*) FROM (SELECT cst_id FROM silver_customers GROUP BY cst_id HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'crm_cust_info', 'null_id', count(*) FILTER (WHERE cst_id IS NULL) FROM silver_customers
  UNION ALL SELECT 'crm_cust_info', 'untrimmed_firstname', count(*) FILTER (WHERE cst_firstname <> trim(cst_firstname, ' ')) FROM silver_customers
  UNION ALL SELECT 'crm_cust_info', 'untrimmed_lastname', count(*) FILTER (WHERE cst_lastname <> trim(cst_lastname, ' ')) FROM silver_customers
  UNION ALL SELECT 'crm_cust_info', 'marital_status_domain', count(*) FILTER (WHERE cst_material_status NOT IN ('Single', 'Married', 'n/a')) FROM silver_customers
  UNION ALL SELECT 'crm_cust_info', 'gender_domain', count(*) FILTER (WHERE cst_gndr NOT IN ('Female', 'Male', 'n/a')) FROM silver_customers
  UNION ALL SELECT 'crm_prd_info', 'null_prd_line', count(*) FILTER (WHERE prd_line IS NULL) FROM silver_products
  UNION ALL SELECT 'crm_prd_info', 'null_prd_id', count(*) FILTER (WHERE prd_id IS NULL) FROM silver_products
  UNION ALL SELECT 'crm_prd_info', 'product_line_domain', count(*) FILTER (WHERE prd_line NOT IN ('Road', 'Mountain', 'Other Sales', 'Touring', 'n/a')) FROM silver_products
  UNION ALL SELECT 'crm_prd_info', 'start_after_end', count(*) FILTER (WHERE prd_start_dt > prd_end_dt) FROM silver_products
  UNION ALL SELECT 'crm_prd_info', 'untrimmed_prd_line', count(*) FILTER (WHERE prd_line <> trim(prd_line, ' ')) FROM silver_products
  UNION ALL SELECT 'crm_prd_info', 'bad_cost', count(*) FILTER (WHERE prd_cost IS NULL OR prd_cost < 0) FROM silver_products
  UNION ALL SELECT 'crm_sales_details', 'bad_measures', count(*) FILTER (WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales < 0 OR sls_price <= 0 OR sls_quantity <= 0) FROM silver_sales
  UNION ALL SELECT 'erp_cust_az12', 'future_bdate', count(*) FILTER (WHERE bdate > DATE '2026-01-01') FROM silver_demographics
  UNION ALL SELECT 'erp_cust_az12', 'gender_domain', count(*) FILTER (WHERE gen NOT IN ('Female', 'Male', 'n/a')) FROM silver_demographics
  UNION ALL SELECT 'erp_loc_a101', 'orphan_cid', count(*) FROM silver_locations l WHERE cid IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))))
SELECT table_name, check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM checks
