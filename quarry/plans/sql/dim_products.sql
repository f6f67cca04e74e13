-- Product dimension: current versions with their category, numbered 1..N.
-- uses: silver_products, silver_categories
SELECT CAST(row_number() OVER (ORDER BY p.prd_start_dt ASC NULLS FIRST, p.prd_key ASC NULLS FIRST, p.prd_id ASC NULLS FIRST,
         g.id ASC NULLS FIRST, g.cat ASC NULLS FIRST, g.subcat ASC NULLS FIRST, g.maintenance ASC NULLS FIRST) AS BIGINT) AS product_key,
  p.prd_id AS product_id, g.id AS category_id, p.prd_key AS product_number, p.prd_nm AS product_name,
  g.cat AS category, g.subcat AS sub_category, p.prd_cost AS cost, p.prd_line AS product_line,
  p.prd_start_dt AS starting_date, p.prd_end_dt AS end_date, g.maintenance
FROM silver_products p
JOIN silver_categories g ON upper(rtrim(g.id, ' ')) = upper(rtrim(p.cat_id, ' '))
WHERE p.prd_end_dt IS NULL
