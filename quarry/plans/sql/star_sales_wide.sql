-- The fact with the reporting attributes of both dimensions.
-- uses: fact_sales, dim_customers, dim_products
SELECT f.*, c.customer_number, c.country, c.gender, p.product_number, p.category, p.sub_category, p.product_line
FROM fact_sales f
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
LEFT JOIN dim_products p ON p.product_key = f.product_key
