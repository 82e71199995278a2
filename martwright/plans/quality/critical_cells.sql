-- Per table, batch and critical field: the rows, and those in which the field is filled.
WITH cells(table_name, loaded_at, fields) AS (
    SELECT 'customers', NULL::TIMESTAMP,
           MAP {'customer_id': customer_id, 'company_name': company_name}
    FROM customers
    UNION ALL
    SELECT 'customers_delta', loaded_at, MAP {'customer_id': customer_id,
           'company_name': company_name, 'country': country, 'region': region}
    FROM customers_delta
    UNION ALL
    SELECT 'order_headers', NULL,
           MAP {'order_id': order_id::TEXT, 'customer_id': customer_id, 'order_date': order_date::TEXT}
    FROM order_headers
    UNION ALL
    SELECT 'order_headers_delta', loaded_at, MAP {'order_id': order_id::TEXT,
           'customer_id': customer_id, 'order_date': order_date::TEXT,
           'shipped_date': shipped_date::TEXT, 'ship_region': ship_region,
           'ship_postal_code': ship_postal_code}
    FROM order_headers_delta
    UNION ALL
    SELECT if(loaded_at IS NULL, 'order_details', 'order_details_delta'), loaded_at,
           MAP {'order_id': order_id::TEXT, 'product_id': product_id::TEXT,
                'unit_price': unit_price::TEXT, 'quantity': quantity::TEXT}
    FROM (FROM order_details UNION ALL BY NAME FROM order_details_delta)
    UNION ALL
    SELECT 'products', NULL, MAP {'product_id': product_id::TEXT, 'product_name': product_name}
    FROM products
    UNION ALL
    SELECT 'employees', NULL,
           MAP {'employee_id': employee_id::TEXT, 'first_name': first_name, 'last_name': last_name}
    FROM employees
)
SELECT table_name, loaded_at, column_name, count(*) AS total,
       count(*) FILTER (trim(text, ' ') <> '') AS filled
FROM (
    SELECT *, unnest(map_keys(fields)) AS column_name, unnest(map_values(fields)) AS text FROM cells
)
GROUP BY ALL
