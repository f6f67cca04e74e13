-- Revenue per country and category with country subtotals and a grand total.
-- uses: star_sales_wide
SELECT country, category, grouping(country) = 0 AS country_level, grouping(category) = 0 AS category_level,
  CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(*) AS lines
FROM star_sales_wide GROUP BY ROLLUP (country, category)
