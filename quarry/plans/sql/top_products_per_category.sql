-- The three products with the highest revenue per category.
-- uses: star_sales_wide
WITH c AS (SELECT category, product_key, product_number, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
             CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units FROM star_sales_wide GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_key ASC) AS rank FROM c)
SELECT category, CAST(rank AS INTEGER) AS rank, product_key, product_number, revenue, units FROM r WHERE rank <= 3
