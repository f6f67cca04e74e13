-- Raw rows, distinct rows and dates per customer id, and the date of the record kept.
-- uses: silver_customers
WITH d AS (SELECT DISTINCT * FROM crm_cust_info WHERE cst_id IS NOT NULL),
r AS (SELECT cst_id, count(*) AS raw_rows, min(cst_create_date) AS first_create_date, max(cst_create_date) AS last_create_date
      FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY cst_id),
k AS (SELECT s.cst_id, s.cst_create_date AS kept_create_date,
        (SELECT count(*) FROM d WHERE d.cst_id = s.cst_id) AS distinct_rows,
        (SELECT count(*) FROM d WHERE d.cst_id = s.cst_id AND d.cst_create_date IS NOT DISTINCT FROM s.cst_create_date) >= 2 AS tied
      FROM silver_customers s)
SELECT r.cst_id, r.raw_rows, k.distinct_rows, r.first_create_date, r.last_create_date, k.kept_create_date, k.tied
FROM r JOIN k ON r.cst_id = k.cst_id
