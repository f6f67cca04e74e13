-- Silver against gold: rows, revenue, and sales lost to unknown customers or products.
-- uses: silver_sales, dim_customers, dim_products, fact_sales
WITH flagged AS (
  SELECT s.*,
    NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = s.sls_cust_id) AS unknown_customer,
    NOT EXISTS (SELECT 1 FROM dim_products p WHERE upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))) AS unknown_product
  FROM silver_sales s)
SELECT count(*) AS silver_rows, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS silver_revenue,
  (SELECT count(*) FROM fact_sales) AS gold_rows,
  (SELECT CAST(coalesce(sum(sales_amount), 0) AS BIGINT) FROM fact_sales) AS gold_revenue,
  count(*) FILTER (WHERE unknown_customer) AS unknown_customer_rows,
  count(*) FILTER (WHERE unknown_product) AS unknown_product_rows,
  CAST(coalesce(sum(sls_sales) FILTER (WHERE unknown_customer OR unknown_product), 0) AS BIGINT) AS lost_revenue,
  count(*) FILTER (WHERE sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AND sls_price IS NOT NULL
                   AND CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price) AS mismatch_rows
FROM flagged
