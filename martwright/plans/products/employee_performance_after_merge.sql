SELECT year, quarter, employee_id, count(DISTINCT order_id) AS order_count,
       sum(amount)::DOUBLE AS total_sales,
       count(DISTINCT version || ':' || customer_id) AS customer_versions,
       count(DISTINCT customer_id) FILTER (version IS NOT NULL) AS distinct_customers,
       rank() OVER (PARTITION BY year, quarter ORDER BY sum(amount) DESC) AS sales_rank
FROM (SELECT *, year(order_date) AS year, quarter(order_date) AS quarter FROM ${merged_facts})
SEMI JOIN employees USING (employee_id)
WHERE order_date IS NOT NULL
GROUP BY year, quarter, employee_id
