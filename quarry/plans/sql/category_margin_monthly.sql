-- Monthly revenue, cost and margin per category, each sale costed once, at the newest product version valid that day.
-- uses: silver_sales, silver_products
WITH lines AS (SELECT row_number() OVER () AS line, * FROM silver_sales WHERE sls_order_dt IS NOT NULL),
versioned AS (
  SELECT l.*, p.cat_id, p.prd_cost, p.prd_start_dt IS NOT NULL AS costed FROM lines l
  LEFT JOIN silver_products p ON upper(rtrim(p.prd_key, ' ')) = upper(rtrim(l.sls_prd_key, ' '))
    AND p.prd_start_dt <= l.sls_order_dt AND (p.prd_end_dt IS NULL OR l.sls_order_dt < p.prd_end_dt)
  QUALIFY row_number() OVER (PARTITION BY l.line ORDER BY p.prd_start_dt DESC NULLS LAST, p.prd_id DESC NULLS LAST,
    p.cat_id DESC NULLS LAST, p.prd_cost DESC NULLS LAST) = 1),
names AS (SELECT upper(rtrim(id, ' ')) AS id, min(cat) AS cat FROM erp_px_cat_g1v2 WHERE id IS NOT NULL GROUP BY 1)
SELECT n.cat AS category, CAST(date_trunc('month', v.sls_order_dt) AS DATE) AS month, count(*) AS lines,
  count(*) FILTER (WHERE v.costed) AS costed_lines, CAST(coalesce(sum(v.sls_sales), 0) AS BIGINT) AS revenue,
  CAST(coalesce(sum(CAST(v.sls_quantity AS BIGINT) * v.prd_cost), 0) AS BIGINT) AS cost,
  CAST(coalesce(sum(v.sls_sales), 0) AS BIGINT) - CAST(coalesce(sum(CAST(v.sls_quantity AS BIGINT) * v.prd_cost), 0) AS BIGINT) AS margin
FROM versioned v LEFT JOIN names n ON n.id = upper(rtrim(v.cat_id, ' '))
GROUP BY 1, 2
