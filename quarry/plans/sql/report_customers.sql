-- Per customer: orders, products, revenue, units, first and last order, recency, average order value.
-- uses: fact_sales, dim_customers
SELECT f.customer_key, c.customer_number, c.country, count(DISTINCT order_number) AS orders,
  count(DISTINCT product_key) AS products, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, min(order_date) AS first_order, max(order_date) AS last_order,
  CAST(DATE '2026-01-01' - max(order_date) AS INTEGER) AS days_since_last,
  CASE WHEN count(DISTINCT order_number) > 0 THEN CAST(coalesce(sum(sales_amount), 0) AS DOUBLE) / count(DISTINCT order_number) END AS avg_order_value
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY f.customer_key, c.customer_number, c.country
