-- Each sale with the product version valid on its order date.
-- uses: silver_sales, silver_products
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id, s.sls_order_dt, s.sls_sales, s.sls_quantity,
  p.prd_id, p.cat_id, p.prd_cost, p.prd_start_dt,
  CAST(s.sls_sales AS BIGINT) - CAST(s.sls_quantity AS BIGINT) * p.prd_cost AS margin
FROM silver_sales s
LEFT JOIN silver_products p ON upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
  AND p.prd_start_dt <= s.sls_order_dt AND (p.prd_end_dt IS NULL OR s.sls_order_dt < p.prd_end_dt)
