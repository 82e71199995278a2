-- Employee performance with its sales as an exact decimal.
SELECT *, rank() OVER (PARTITION BY year, quarter ORDER BY total_sales DESC) AS sales_rank
FROM (
    SELECT year(order_date) AS year, quarter(order_date) AS quarter, employee_id, full_name, title,
           age_at_hire, city, country, count(DISTINCT order_id) AS order_count,
           sum(amount) AS total_sales,
           sum(amount)::DOUBLE / count(DISTINCT order_id) AS sales_per_order,
           count(DISTINCT product_id) FILTER (product_id IN (SELECT product_id FROM products))
               AS distinct_products,
           count(DISTINCT customer_id) FILTER (customer_id IN (SELECT customer_id FROM customers))
               AS distinct_customers
    FROM ${sales_lines} JOIN ${dim_employee} USING (employee_id)
    WHERE order_date IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
)
