-- Raw gender values other than the accepted labels, with their frequency.
SELECT gen, count(*) AS rows FROM erp_cust_az12
WHERE gen IS NOT NULL AND upper(rtrim(gen, ' ')) NOT IN ('FEMALE', 'MALE', 'N/A') GROUP BY gen
