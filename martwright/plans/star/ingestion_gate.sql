WITH cells(loaded_at, table_name, check_name, bad) AS (
    SELECT NULL::TIMESTAMP, 'order_headers', 'null_key', order_id IS NULL FROM order_headers
    UNION ALL SELECT NULL, 'order_details', 'null_key', order_id IS NULL FROM order_details
    UNION ALL SELECT NULL, 'products', 'null_key', product_id IS NULL FROM products
    UNION ALL SELECT NULL, 'customers', 'null_key', customer_id IS NULL FROM customers
    UNION ALL SELECT NULL, 'employees', 'null_key', employee_id IS NULL FROM employees
    UNION ALL SELECT NULL, 'order_details', 'negative_values', unit_price < 0 OR quantity < 0
    FROM order_details
    UNION ALL SELECT loaded_at, 'customers_delta', 'null_key', customer_id IS NULL
    FROM customers_delta
    UNION ALL SELECT loaded_at, 'order_headers_delta', 'null_key', order_id IS NULL
    FROM order_headers_delta
    UNION ALL SELECT loaded_at, 'order_details_delta', 'null_key', order_id IS NULL
    FROM order_details_delta
    UNION ALL
    SELECT loaded_at, 'order_details_delta', 'negative_values', unit_price < 0 OR quantity < 0
    FROM order_details_delta
)
SELECT loaded_at, table_name, check_name, count(*) AS total, count(*) FILTER (bad) AS violations,
       if(violations > 0, 'FAIL', 'PASS') AS status,
       sum(violations) OVER (PARTITION BY loaded_at) = 0 AS batch_admitted
FROM cells GROUP BY loaded_at, table_name, check_name
