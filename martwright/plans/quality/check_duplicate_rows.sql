WITH counts(table_name, total, column_count, copies) AS (
    SELECT 'order_details', count(*), 5, count(*) - count(DISTINCT t) FROM order_details t
    UNION ALL SELECT 'order_headers', count(*), 14, count(*) - count(DISTINCT t) FROM order_headers t
    UNION ALL SELECT 'customers', count(*), 11, count(*) - count(DISTINCT t) FROM customers t
    UNION ALL SELECT 'products', count(*), 10, count(*) - count(DISTINCT t) FROM products t
    UNION ALL SELECT 'suppliers', count(*), 12, count(*) - count(DISTINCT t) FROM suppliers t
    UNION ALL SELECT 'country_stats', count(*), 35, count(*) - count(DISTINCT t) FROM country_stats t
    UNION ALL SELECT 'customers_delta', count(*), 12, count(*) - count(DISTINCT t)
    FROM (SELECT * EXCLUDE row_id FROM customers_delta) t
    UNION ALL SELECT 'order_headers_delta', count(*), 15, count(*) - count(DISTINCT t)
    FROM (SELECT * EXCLUDE row_id FROM order_headers_delta) t
    UNION ALL SELECT 'order_details_delta', count(*), 6, count(*) - count(DISTINCT t)
    FROM (SELECT * EXCLUDE row_id FROM order_details_delta) t
)
FROM (
    SELECT *, if(total = 0, 0, 100 * copies / total) AS copies_pct,
           CASE WHEN total = 0 OR copies_pct >= 1 THEN 'FAIL' WHEN copies = 0 THEN 'PASS'
                ELSE 'WARNING' END AS status
    FROM counts
) JOIN ${severities} USING (status)
