-- Customers holding at least one percent of all sales lines.
-- uses: silver_sales
WITH t AS (SELECT count(*) AS n, sum(sls_sales) AS s FROM silver_sales),
c AS (SELECT sls_cust_id, count(*) AS lines, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue FROM silver_sales
      WHERE sls_cust_id IS NOT NULL GROUP BY 1)
SELECT sls_cust_id, lines, CAST(lines AS DOUBLE) / t.n AS line_share, revenue,
  CASE WHEN t.s <> 0 THEN CAST(revenue AS DOUBLE) / t.s END AS revenue_share
FROM c, t WHERE lines * 100 >= t.n
