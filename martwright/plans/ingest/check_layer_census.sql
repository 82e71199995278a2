WITH counts(entity, row_count) AS (
    SELECT list_name, count(id)
    FROM (SELECT unnest(['category', 'shipper', 'sales_region', 'territory']) AS list_name)
    LEFT JOIN code_lists USING (list_name) GROUP BY list_name
    UNION ALL SELECT 'employee_territories', count(code)
    FROM (SELECT unnest(territory_ids) AS code FROM employees)
    UNION ALL SELECT 'suppliers', count(*) FROM suppliers
    UNION ALL SELECT 'customers', count(*) FROM customers
    UNION ALL SELECT 'employees', count(*) FROM employees
    UNION ALL SELECT 'country_stats', count(*) FROM country_stats
    UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'order_headers', count(*) FROM order_headers
    UNION ALL SELECT 'order_details', count(*) FROM order_details
    UNION ALL SELECT 'customers_delta', count(*) FROM customers_delta
    UNION ALL SELECT 'order_headers_delta', count(*) FROM order_headers_delta
    UNION ALL SELECT 'order_details_delta', count(*) FROM order_details_delta
)
FROM (SELECT *, if(row_count = 0, 'WARNING', 'PASS') AS status FROM counts)
JOIN ${severities} USING (status)
