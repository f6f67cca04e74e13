-- New and returning buyers per month, with their revenue.
-- uses: fact_sales
WITH m AS (SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month, coalesce(sum(sales_amount), 0) AS revenue
           FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, month = min(month) OVER (PARTITION BY customer_key) AS is_new FROM m)
SELECT month, count(*) FILTER (WHERE is_new) AS new_customers, count(*) FILTER (WHERE NOT is_new) AS returning_customers,
  CAST(coalesce(sum(revenue) FILTER (WHERE is_new), 0) AS BIGINT) AS new_revenue,
  CAST(coalesce(sum(revenue) FILTER (WHERE NOT is_new), 0) AS BIGINT) AS returning_revenue
FROM f GROUP BY month
