-- Fact rows without an order number.
-- uses: fact_sales
SELECT * FROM fact_sales WHERE order_number IS NULL
