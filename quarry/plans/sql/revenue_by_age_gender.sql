-- Revenue, lines and buyers per age band at order time and gender.
-- uses: fact_sales, dim_customers
WITH a AS (
  SELECT f.*, c.gender, c.birthdate,
    year(f.order_date) - year(c.birthdate) - CASE WHEN month(f.order_date) < month(c.birthdate)
      OR (month(f.order_date) = month(c.birthdate) AND day(f.order_date) < day(c.birthdate)) THEN 1 ELSE 0 END AS age
  FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key)
SELECT CASE WHEN birthdate IS NULL OR order_date IS NULL OR age < 0 THEN 'unknown' WHEN age < 25 THEN 'under 25'
  WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band,
  gender, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue, count(*) AS lines, count(DISTINCT customer_key) AS customers
FROM a GROUP BY 1, 2
