WITH counts(table_name, rule_name, total, violations) AS (
    SELECT 'order_headers', 'ship_dates', count(shipped_date - order_date),
           count(*) FILTER (shipped_date < order_date) FROM order_headers
    UNION ALL SELECT 'order_headers', 'required_dates', count(required_date - order_date),
           count(*) FILTER (required_date < order_date) FROM order_headers
    UNION ALL SELECT 'order_headers_delta', 'ship_dates', count(shipped_date - order_date),
           count(*) FILTER (shipped_date < order_date) FROM order_headers_delta
    UNION ALL SELECT 'order_headers_delta', 'required_dates', count(required_date - order_date),
           count(*) FILTER (required_date < order_date) FROM order_headers_delta
    UNION ALL SELECT 'employees', 'hire_dates', count(hire_date - birth_date),
           count(*) FILTER (hire_date <= birth_date) FROM employees
)
FROM (SELECT *, if(violations > 0, 'FAIL', 'PASS') AS status FROM counts)
JOIN ${severities} USING (status)
