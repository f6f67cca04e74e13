-- Cleaned demographic rows whose customer id matches no cleaned customer.
-- uses: silver_demographics, silver_customers
SELECT cid, bdate, gen FROM silver_demographics a WHERE cid IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(a.cid, ' ')))
