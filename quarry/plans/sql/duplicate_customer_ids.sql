-- Raw customer ids on two or more rows; all NULL ids count as one value.
SELECT cst_id, count(*) AS dupes FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1
