-- Current products and their total and average cost per category and sub-category.
-- uses: dim_products
SELECT category, sub_category, count(*) AS products, CAST(sum(cost) AS BIGINT) AS total_cost,
  CAST(sum(cost) AS DOUBLE) / count(*) AS avg_cost
FROM dim_products GROUP BY category, sub_category
