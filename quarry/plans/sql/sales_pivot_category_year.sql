-- Revenue per category with one column per order year.
-- uses: star_sales_wide
SELECT category,
  CAST(coalesce(sum(sales_amount) FILTER (WHERE year(order_date) = 2019), 0) AS BIGINT) AS y2019,
  CAST(coalesce(sum(sales_amount) FILTER (WHERE year(order_date) = 2020), 0) AS BIGINT) AS y2020,
  CAST(coalesce(sum(sales_amount) FILTER (WHERE year(order_date) = 2021), 0) AS BIGINT) AS y2021,
  CAST(coalesce(sum(sales_amount) FILTER (WHERE year(order_date) = 2022), 0) AS BIGINT) AS y2022,
  CAST(coalesce(sum(sales_amount) FILTER (WHERE year(order_date) = 2023), 0) AS BIGINT) AS y2023,
  CAST(coalesce(sum(sales_amount) FILTER (WHERE year(order_date) = 2024), 0) AS BIGINT) AS y2024,
  CAST(coalesce(sum(sales_amount) FILTER (WHERE year(order_date) = 2025), 0) AS BIGINT) AS y2025,
  CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total
FROM star_sales_wide GROUP BY category
