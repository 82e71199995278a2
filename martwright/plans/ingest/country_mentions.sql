-- The country of every row of the four address tables, as stored and standardised.
SELECT table_name, country, coalesce(standard_name, country) AS standard_country
FROM (
    SELECT 'customers' AS table_name, country FROM customers
    UNION ALL SELECT 'employees', country FROM employees
    UNION ALL SELECT 'suppliers', country FROM suppliers
    UNION ALL SELECT 'order_headers', ship_country FROM order_headers
) LEFT JOIN ${standard_names} ON country = short_name
WHERE country IS NOT NULL
