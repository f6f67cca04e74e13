-- Revenue, units, lines and average price per product line and order year.
-- uses: star_sales_wide
SELECT product_line, CAST(year(order_date) AS INTEGER) AS year, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(*) AS lines, avg(price) AS avg_price
FROM star_sales_wide WHERE order_date IS NOT NULL GROUP BY 1, 2
