-- Share of each first-order cohort active in each later month.
-- uses: fact_sales
WITH a AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fact_sales WHERE order_date IS NOT NULL),
c AS (SELECT customer_key, month, min(month) OVER (PARTITION BY customer_key) AS cohort FROM a),
k AS (SELECT cohort, CAST((year(month) - year(cohort)) * 12 + month(month) - month(cohort) AS INTEGER) AS month_offset, count(*) AS active FROM c GROUP BY 1, 2)
SELECT k.cohort, k.month_offset, s.active AS cohort_size, k.active, CAST(k.active AS DOUBLE) / s.active AS retention
FROM k JOIN k s ON s.cohort = k.cohort AND s.month_offset = 0
