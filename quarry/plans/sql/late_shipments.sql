-- Sales lines shipped after their due date.
-- uses: silver_sales
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
  CAST(sls_ship_dt - sls_due_dt AS INTEGER) AS days_late
FROM silver_sales WHERE sls_ship_dt > sls_due_dt
