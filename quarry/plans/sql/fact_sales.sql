-- Sales fact: silver sales lines with both surrogate keys; unknown customers or products drop out.
-- uses: silver_sales, dim_customers, dim_products
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
  s.sls_order_dt AS order_date, s.sls_ship_dt AS ship_date, s.sls_due_dt AS due_date,
  s.sls_quantity AS quantity, s.sls_sales AS sales_amount, s.sls_price AS price
FROM silver_sales s
JOIN dim_customers c ON c.customer_id = s.sls_cust_id
JOIN dim_products p ON upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
