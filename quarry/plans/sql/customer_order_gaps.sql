-- Days between consecutive order dates, per customer with two or more.
-- uses: fact_sales
WITH d AS (SELECT DISTINCT customer_key, order_date FROM fact_sales WHERE order_date IS NOT NULL),
g AS (SELECT customer_key, order_date, CAST(order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS INTEGER) AS gap FROM d)
SELECT customer_key, count(*) AS order_days, min(gap) AS min_gap, max(gap) AS max_gap, avg(gap) AS avg_gap,
  arg_max(gap, order_date) AS last_gap
FROM g GROUP BY customer_key HAVING count(*) >= 2
