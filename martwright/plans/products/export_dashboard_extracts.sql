SELECT * REPLACE (
    nullif(title, '') AS title, nullif(city, '') AS city, nullif(country, '') AS country,
    round(total_sales, 2) AS total_sales,
    (sign(total_sales) * (((abs(total_sales) * 1000000)::HUGEINT + 5000 * order_count)
        // (10000 * order_count)))::DECIMAL(36, 0) * 0.01 AS sales_per_order
)
FROM ${exact_employee_performance}
