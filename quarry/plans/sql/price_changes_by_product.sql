-- Days on which a product's lowest charged price changed from its previous sales day.
-- uses: silver_sales
WITH d AS (SELECT sls_prd_key, sls_order_dt, min(sls_price) AS new_price FROM silver_sales
           WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL AND sls_price IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, lag(new_price) OVER (PARTITION BY sls_prd_key ORDER BY sls_order_dt) AS old_price FROM d)
SELECT sls_prd_key, sls_order_dt, old_price, new_price FROM p WHERE old_price IS NOT NULL AND old_price <> new_price
