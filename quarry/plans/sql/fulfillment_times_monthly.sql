-- Per order month: shipping times, late and early shipments.
-- uses: silver_sales
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, count(*) AS lines, count(sls_ship_dt) AS shipped,
  avg(sls_ship_dt - sls_order_dt) AS avg_days_to_ship, CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_days_to_ship,
  count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS late, count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS shipped_before_order
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
