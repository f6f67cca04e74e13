-- Customer dimension: CRM customers with ERP birth date, country and fallback gender, numbered 1..N.
-- uses: silver_customers, silver_demographics, silver_locations
SELECT CAST(row_number() OVER (ORDER BY c.cst_id ASC NULLS FIRST, a.bdate ASC NULLS FIRST, l.cntry ASC NULLS FIRST,
         coalesce(nullif(c.cst_gndr, 'n/a'), a.gen, 'n/a') ASC NULLS FIRST) AS BIGINT) AS customer_key,
  c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS firstname, c.cst_lastname AS lastname,
  a.bdate AS birthdate, l.cntry AS country, c.cst_material_status AS marital_status,
  coalesce(nullif(c.cst_gndr, 'n/a'), a.gen, 'n/a') AS gender, c.cst_create_date AS create_date
FROM silver_customers c
LEFT JOIN silver_demographics a ON upper(rtrim(a.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
LEFT JOIN silver_locations l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
