WITH filled AS (
    SELECT 'order_details' AS table_name, count(*) AS total, count(COLUMNS(*)) FROM order_details
    UNION ALL BY NAME
    SELECT 'order_headers' AS table_name, count(*) AS total, count(COLUMNS(*)) FROM order_headers
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, count(*) AS total, count(COLUMNS(*)) FROM customers
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(*) AS total, count(COLUMNS(*)) FROM products
    UNION ALL BY NAME
    SELECT 'suppliers' AS table_name, count(*) AS total, count(COLUMNS(*)) FROM suppliers
    UNION ALL BY NAME
    SELECT 'employees' AS table_name, count(*) AS total, count(COLUMNS(*)) FROM employees
    UNION ALL BY NAME
    SELECT 'country_stats' AS table_name, count(*) AS total, count(COLUMNS(*)) FROM country_stats
)
SELECT table_name, column_name, total, total - n AS null_count, 100 * null_count / total AS null_pct,
       if(null_pct < 15, 'WARNING', 'FAIL') AS status, if(null_pct < 15, 'MEDIUM', 'HIGH') AS severity
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, total)) INTO NAME column_name VALUE n)
WHERE n < total
