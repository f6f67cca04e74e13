-- Revenue, units and orders per customer country and product category.
-- uses: star_sales_wide
SELECT country, category, CAST(sum(sales_amount) AS BIGINT) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
  count(DISTINCT order_number) AS orders FROM star_sales_wide GROUP BY country, category
