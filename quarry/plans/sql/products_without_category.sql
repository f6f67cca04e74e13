-- Cleaned product versions whose category id is not in the category master.
-- uses: silver_products, silver_categories
SELECT prd_id, cat_id, prd_key, prd_end_dt IS NULL AS is_current FROM silver_products p
WHERE NOT EXISTS (SELECT 1 FROM silver_categories g WHERE upper(rtrim(g.id, ' ')) = upper(rtrim(p.cat_id, ' ')))
