-- Per product line and order month: lines with both dates, late lines and the late rate.
-- uses: star_sales_wide
SELECT product_line, CAST(date_trunc('month', order_date) AS DATE) AS month,
  count(*) FILTER (WHERE ship_date IS NOT NULL AND due_date IS NOT NULL) AS lines_with_dates,
  count(*) FILTER (WHERE ship_date > due_date) AS late_lines,
  CASE WHEN count(*) FILTER (WHERE ship_date IS NOT NULL AND due_date IS NOT NULL) > 0
       THEN count(*) FILTER (WHERE ship_date > due_date) / count(*) FILTER (WHERE ship_date IS NOT NULL AND due_date IS NOT NULL) END AS late_rate
FROM star_sales_wide WHERE order_date IS NOT NULL GROUP BY 1, 2
