-- Per product number and category id: versions, first start, and the open version.
-- uses: silver_products
SELECT prd_key, cat_id, count(*) AS versions, min(prd_start_dt) AS first_start,
  min(prd_id) FILTER (WHERE prd_end_dt IS NULL) AS current_prd_id,
  first(prd_cost ORDER BY prd_id ASC NULLS LAST, prd_cost ASC NULLS FIRST) FILTER (WHERE prd_end_dt IS NULL) AS current_cost,
  count(*) FILTER (WHERE prd_end_dt IS NULL) AS open_versions
FROM silver_products GROUP BY prd_key, cat_id
