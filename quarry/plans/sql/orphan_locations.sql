-- Cleaned location rows whose customer id matches no cleaned customer.
-- uses: silver_locations, silver_customers
SELECT cid, cntry FROM silver_locations l WHERE cid IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' ')))
