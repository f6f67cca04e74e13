-- Sales lines with parsed dates and repaired amount and price.
WITH typed AS (
  SELECT *,
    sls_quantity * abs(sls_price) AS expected,
    CASE WHEN sls_quantity <> 0 THEN CAST(trunc(sls_sales / sls_quantity) AS INTEGER) END AS derived_price
  FROM crm_sales_details)
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
  CASE WHEN regexp_full_match(CAST(sls_order_dt AS VARCHAR), '[0-9]{8}') THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
  CASE WHEN regexp_full_match(CAST(sls_ship_dt AS VARCHAR), '[0-9]{8}') THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
  CASE WHEN regexp_full_match(CAST(sls_due_dt AS VARCHAR), '[0-9]{8}') THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
  CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR (expected IS NOT NULL AND sls_sales <> expected) THEN expected ELSE sls_sales END AS INTEGER) AS sls_sales,
  sls_quantity,
  CAST(CASE WHEN sls_price > 0 THEN sls_price WHEN sls_price < 0 THEN -sls_price ELSE derived_price END AS INTEGER) AS sls_price,
  TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM typed
