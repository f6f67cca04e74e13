-- The ten customers with the highest revenue per country.
-- uses: star_sales_wide
WITH c AS (SELECT country, customer_key, customer_number, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue
           FROM star_sales_wide GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY revenue DESC, customer_key ASC) AS rank FROM c)
SELECT country, CAST(rank AS INTEGER) AS rank, customer_key, customer_number, revenue FROM r WHERE rank <= 10
