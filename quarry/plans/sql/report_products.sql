-- Per product: orders, customers, units, revenue, margin, rank and share within the category.
-- uses: fact_sales, dim_products
WITH p AS (
  SELECT f.product_key, d.product_number, d.category, d.cost, count(DISTINCT order_number) AS orders,
    count(DISTINCT customer_key) AS customers, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
    CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
  FROM fact_sales f LEFT JOIN dim_products d ON d.product_key = f.product_key
  GROUP BY f.product_key, d.product_number, d.category, d.cost)
SELECT product_key, product_number, category, orders, customers, units, revenue, revenue - units * cost AS margin,
  CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS category_rank,
  CASE WHEN sum(revenue) OVER (PARTITION BY category) <> 0 THEN revenue / sum(revenue) OVER (PARTITION BY category) END AS category_share
FROM p
