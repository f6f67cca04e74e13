-- ERP locations: separators removed from ids, country names normalized.
SELECT replace(cid, '-', '') AS cid,
  CASE WHEN upper(trim(cntry, ' ')) IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
       WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
       WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
       ELSE cntry END AS cntry,
  TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM erp_loc_a101
