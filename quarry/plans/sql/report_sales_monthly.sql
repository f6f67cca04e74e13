-- Monthly revenue, units, orders and customers, running revenue and change from the previous month.
-- uses: fact_sales
WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT month, revenue, units, orders, customers,
  CAST(sum(revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_revenue,
  revenue - lag(revenue) OVER (ORDER BY month) AS revenue_change
FROM m
