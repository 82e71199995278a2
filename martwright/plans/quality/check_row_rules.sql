WITH counts(table_name, rule_name, total, violations) AS (
    SELECT 'order_details', 'negative_price', count(*), count(*) FILTER (unit_price < 0)
    FROM order_details
    UNION ALL SELECT 'order_details', 'zero_quantity', count(*), count(*) FILTER (quantity <= 0)
    FROM order_details
    UNION ALL
    SELECT 'order_details_delta', 'negative_price', count(*), count(*) FILTER (unit_price < 0)
    FROM order_details_delta
    UNION ALL SELECT 'order_details_delta', 'zero_quantity', count(*), count(*) FILTER (quantity <= 0)
    FROM order_details_delta
    UNION ALL SELECT 'products', 'null_price', count(*), count(*) - count(unit_price) FROM products
    UNION ALL SELECT 'order_headers', 'null_order_date', count(*), count(*) - count(order_date)
    FROM order_headers
    UNION ALL SELECT 'order_headers_delta', 'null_order_date', count(*), count(*) - count(order_date)
    FROM order_headers_delta
)
SELECT counts.*, if(violations = 0, 'PASS', grades.status) AS status,
       if(violations = 0, 'LOW', grades.severity) AS severity
FROM counts JOIN (VALUES
    ('negative_price', 'FAIL', 'HIGH'), ('zero_quantity', 'WARNING', 'MEDIUM'),
    ('null_price', 'WARNING', 'MEDIUM'), ('null_order_date', 'FAIL', 'CRITICAL')
) grades(rule_name, status, severity) USING (rule_name)
