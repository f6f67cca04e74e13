-- Cleaned sales lines whose measures are still missing or out of range.
-- uses: silver_sales
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_sales, sls_quantity, sls_price FROM silver_sales
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales < 0 OR sls_price <= 0 OR sls_quantity <= 0
