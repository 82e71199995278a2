WITH counts(table_name, text, n, bad) AS (
    SELECT 'customers', contact_title, count(contact_title), upper(contact_title) NOT IN (
        'BUYER', 'HEAD OF PURCHASING', 'PROPRIETOR', 'STORE LEAD', 'BOOKKEEPER', 'STOCK PLANNER')
    FROM customers GROUP BY contact_title
    UNION ALL
    SELECT 'employees', title_of_courtesy, count(title_of_courtesy),
           title_of_courtesy NOT IN ('Mr.', 'Ms.', 'Mrs.', 'Dr.', 'Mx.')
    FROM employees GROUP BY title_of_courtesy
    UNION ALL
    SELECT 'order_headers', ship_country, count(ship_country),
           ship_country NOT IN ('USA', 'UK', 'Ireland')
               AND NOT EXISTS (FROM country_stats WHERE country = ship_country)
    FROM order_headers GROUP BY ship_country
)
FROM (
    SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS total,
           coalesce(sum(n) FILTER (bad), 0)::BIGINT AS violations,
           coalesce(list(text ORDER BY n DESC, text) FILTER (bad), [])[:5] AS samples,
           CASE WHEN violations = 0 THEN 'PASS' WHEN violations * 20 < total THEN 'WARNING'
                ELSE 'FAIL' END AS status
    FROM (VALUES ('customers', 'contact_title'), ('employees', 'title_of_courtesy'),
                 ('order_headers', 'ship_country')) checked(table_name, column_name)
    LEFT JOIN counts USING (table_name)
    GROUP BY table_name, column_name
) JOIN ${severities} USING (status)
