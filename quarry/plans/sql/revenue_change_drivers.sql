-- Each category's revenue change from year to year, split into new and dropped products, units and prices.
-- uses: star_sales_wide
WITH yearly AS (
  SELECT category, product_key, year(order_date) AS y, coalesce(sum(sales_amount), 0) AS revenue, coalesce(sum(quantity), 0) AS units
  FROM star_sales_wide WHERE order_date IS NOT NULL GROUP BY ALL),
both_years AS (
  SELECT coalesce(a.category, b.category) AS category, coalesce(a.y, b.y + 1) AS y, a.y IS NOT NULL AS sells, b.y IS NOT NULL AS sold,
    coalesce(a.revenue, 0) AS revenue, coalesce(b.revenue, 0) AS previous, a.units, b.units AS previous_units
  FROM yearly a FULL JOIN yearly b ON a.product_key = b.product_key AND a.category IS NOT DISTINCT FROM b.category AND a.y = b.y + 1),
parts AS (
  SELECT *, CASE WHEN sells AND NOT sold THEN revenue ELSE 0 END AS new_part,
    CASE WHEN sold AND NOT sells THEN -previous ELSE 0 END AS dropped_part,
    CASE WHEN sells AND sold AND previous_units <> 0 THEN sign((units - previous_units) * previous) * sign(previous_units)
      * (abs((units - previous_units) * previous) // abs(previous_units)) ELSE 0 END AS volume_part
  FROM both_years)
SELECT category, CAST(y AS INT) AS year, CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(previous) AS BIGINT) AS previous_revenue,
  CAST(sum(revenue) - sum(previous) AS BIGINT) AS revenue_change, CAST(sum(new_part) AS BIGINT) AS new_products,
  CAST(sum(dropped_part) AS BIGINT) AS dropped_products, CAST(sum(volume_part) AS BIGINT) AS volume_effect,
  CAST(sum(revenue) - sum(previous) - sum(new_part) - sum(dropped_part) - sum(volume_part) AS BIGINT) AS price_effect
FROM parts
WHERE y > (SELECT min(y) FROM yearly) AND y <= (SELECT max(y) FROM yearly)
GROUP BY category, y
