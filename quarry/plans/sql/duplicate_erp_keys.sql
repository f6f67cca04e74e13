-- Customer ids on two or more rows of a cleaned ERP table, with their distinct rows.
-- uses: silver_demographics, silver_locations
SELECT 'erp_cust_az12' AS table_name, cid, count(*) AS dupes,
  count(DISTINCT (cid, bdate, gen, dwh_create_date)) AS variants FROM silver_demographics GROUP BY cid HAVING count(*) >= 2
UNION ALL
SELECT 'erp_loc_a101', cid, count(*), count(DISTINCT (cid, cntry, dwh_create_date)) FROM silver_locations GROUP BY cid HAVING count(*) >= 2
