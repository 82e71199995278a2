WITH checked(table_name, column_name) AS (
    SELECT 'customers', unnest(['customer_id', 'postal_code', 'phone'])
    UNION ALL SELECT 'customers_delta', unnest(['customer_id', 'postal_code'])
    UNION ALL SELECT 'order_headers', unnest(['customer_id', 'ship_postal_code'])
    UNION ALL SELECT 'suppliers', 'phone'
    UNION ALL SELECT 'country_stats', 'currency_code'
), cells(table_name, column_name, text) AS (
    SELECT 'customers', unnest(['customer_id', 'postal_code', 'phone']),
           unnest([customer_id, postal_code, phone]) FROM customers
    UNION ALL SELECT 'customers_delta', unnest(['customer_id', 'postal_code']),
           unnest([customer_id, postal_code]) FROM customers_delta
    UNION ALL SELECT 'order_headers', unnest(['customer_id', 'ship_postal_code']),
           unnest([customer_id, ship_postal_code]) FROM order_headers
    UNION ALL SELECT 'suppliers', 'phone', phone FROM suppliers
    UNION ALL SELECT 'country_stats', 'currency_code', currency_code FROM country_stats
), judged AS (
    SELECT *, if(CASE column_name
        WHEN 'customer_id' THEN regexp_full_match(text, '[A-Z]{3,5}')
        WHEN 'currency_code' THEN regexp_full_match(text, '[A-Z]{3}')
        WHEN 'phone' THEN regexp_full_match(text, '\+?[\p{Nd}\pZ\s()-]{10,}')
        ELSE regexp_full_match(text, '[\pL\pN\pZ\s_-]{3,10}') END, NULL, text) AS bad
    FROM checked LEFT JOIN (FROM cells WHERE trim(text, ' ') <> '') USING (table_name, column_name)
)
SELECT * REPLACE (if(total = 0, 'LOW', severity) AS severity)
FROM (
    SELECT table_name, column_name, count(text) AS total, count(bad) AS violations,
           list_sort(list_distinct(list(bad)))[:3] AS samples,
           CASE WHEN total = 0 THEN 'WARNING' WHEN violations = 0 THEN 'PASS'
                WHEN violations * 20 < total THEN 'WARNING' ELSE 'FAIL' END AS status
    FROM judged GROUP BY table_name, column_name
) JOIN ${severities} USING (status)
