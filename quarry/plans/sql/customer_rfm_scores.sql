-- Recency, frequency and monetary quintiles of customers with a dated order.
-- uses: report_customers
WITH b AS (SELECT customer_key, days_since_last AS recency, orders AS frequency, revenue AS monetary
           FROM report_customers WHERE last_order IS NOT NULL),
s AS (SELECT *, CAST(ntile(5) OVER (ORDER BY recency DESC, customer_key) AS INTEGER) AS r_score,
        CAST(ntile(5) OVER (ORDER BY frequency, customer_key) AS INTEGER) AS f_score,
        CAST(ntile(5) OVER (ORDER BY monetary, customer_key) AS INTEGER) AS m_score FROM b)
SELECT *, r_score * 100 + f_score * 10 + m_score AS rfm FROM s
