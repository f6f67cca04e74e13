-- Per order number: lines, products, units, revenue, customers and dates.
-- uses: silver_sales
SELECT sls_ord_num, count(*) AS lines, count(DISTINCT sls_prd_key) AS distinct_products,
  CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue,
  count(DISTINCT sls_cust_id) AS customers, min(sls_order_dt) AS order_date, max(sls_ship_dt) AS last_ship_date
FROM silver_sales WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num
