-- The business key of every row as text; it is null if a part of it is.
SELECT 'customers' AS table_name, NULL::TIMESTAMP AS loaded_at, customer_id AS key FROM customers
UNION ALL SELECT 'order_headers', NULL, order_id::TEXT FROM order_headers
UNION ALL SELECT 'order_details', NULL, order_id || ',' || product_id FROM order_details
UNION ALL SELECT 'products', NULL, product_id::TEXT FROM products
UNION ALL SELECT 'suppliers', NULL, supplier_id::TEXT FROM suppliers
UNION ALL SELECT 'employees', NULL, employee_id::TEXT FROM employees
UNION ALL SELECT 'customers_delta', loaded_at, customer_id FROM customers_delta
UNION ALL SELECT 'order_headers_delta', loaded_at, order_id::TEXT FROM order_headers_delta
UNION ALL
SELECT 'order_details_delta', loaded_at, order_id || ',' || product_id FROM order_details_delta
