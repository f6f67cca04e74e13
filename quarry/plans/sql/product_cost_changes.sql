-- Cost change from each product version to the next.
-- uses: silver_products
WITH v AS (
  SELECT cat_id, prd_key, prd_id, prd_start_dt, prd_cost AS cost,
    lag(prd_id) OVER w AS prev_prd_id, lag(prd_cost) OVER w AS prev_cost, lag(prd_start_dt) OVER w AS prev_start,
    row_number() OVER w AS n
  FROM silver_products
  WINDOW w AS (PARTITION BY cat_id, prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST,
    prd_cost ASC NULLS FIRST, prd_nm ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST))
SELECT cat_id, prd_key, prd_id, prev_prd_id, prd_start_dt, prev_cost, cost, cost - prev_cost AS cost_change,
  CAST(prd_start_dt - prev_start AS INTEGER) AS days_valid_before
FROM v WHERE n > 1
