-- Product pairs bought together in at least two orders, with their support.
-- uses: silver_sales
WITH b AS (SELECT DISTINCT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS product FROM silver_sales
           WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
p AS (SELECT x.product AS product_a, y.product AS product_b, count(*) AS orders
      FROM b x JOIN b y ON x.sls_ord_num = y.sls_ord_num AND x.product < y.product GROUP BY 1, 2)
SELECT product_a, product_b, orders, CAST(orders AS DOUBLE) / (SELECT count(DISTINCT sls_ord_num) FROM b) AS support
FROM p WHERE orders >= 2
