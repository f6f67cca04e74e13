-- The gold checks with their violation counts.
-- uses: fact_sales, dim_customers, dim_products
WITH checks AS (
  SELECT 'dim_customers' AS table_name, 'gender_domain' AS check_name, count(*) FILTER (WHERE gender NOT IN ('Female', 'Male', 'n/a')) AS violations FROM dim_customers
  UNION ALL SELECT 'fact_sales', 'null_order_number', count(*) FILTER (WHERE order_number IS NULL) FROM fact_sales
  UNION ALL SELECT 'fact_sales', 'unmatched_customer_key', count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)
  UNION ALL SELECT 'fact_sales', 'unmatched_product_key', count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key))
SELECT table_name, check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM checks
