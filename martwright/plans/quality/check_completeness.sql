WITH critical(table_name, fields) AS (VALUES
    ('customers', ['customer_id', 'company_name']),
    ('customers_delta', ['customer_id', 'company_name', 'country', 'region']),
    ('order_headers', ['order_id', 'customer_id', 'order_date']),
    ('order_headers_delta', ['order_id', 'customer_id', 'order_date', 'shipped_date', 'ship_region',
                             'ship_postal_code']),
    ('order_details', ['order_id', 'product_id', 'unit_price', 'quantity']),
    ('order_details_delta', ['order_id', 'product_id', 'unit_price', 'quantity']),
    ('products', ['product_id', 'product_name']),
    ('employees', ['employee_id', 'first_name', 'last_name'])
), counts AS (
    SELECT table_name, column_name, sum(filled) AS filled, sum(total) AS total
    FROM (SELECT table_name, unnest(fields) AS column_name FROM critical)
    LEFT JOIN ${critical_cells} USING (table_name, column_name)
    GROUP BY ALL
)
FROM (
    SELECT table_name, column_name, coalesce(100 * filled / total, 0) AS filled_pct,
           coalesce(100 * sum(filled) OVER w / sum(total) OVER w, 0) AS score,
           CASE WHEN score >= 95 THEN 'PASS' WHEN score >= 80 OR total IS NULL THEN 'WARNING'
                ELSE 'FAIL' END AS status
    FROM counts WINDOW w AS (PARTITION BY table_name)
) JOIN ${severities} USING (status)
