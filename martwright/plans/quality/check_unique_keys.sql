FROM (
    SELECT table_name, coalesce(sum(n), 0)::BIGINT AS total, count(*) FILTER (n > 1) AS repeated_keys,
           coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS violations,
           coalesce(list(key ORDER BY n DESC, key) FILTER (n > 1), [])[:3] AS samples,
           CASE WHEN violations = 0 THEN 'PASS' WHEN violations * 100 < total THEN 'WARNING'
                ELSE 'FAIL' END AS status
    FROM (
        SELECT unnest(['customers', 'order_headers', 'order_details', 'products', 'suppliers',
            'employees', 'customers_delta', 'order_headers_delta', 'order_details_delta']) AS table_name
    ) LEFT JOIN (
        SELECT table_name, key, count(key) AS n FROM ${business_keys} GROUP BY ALL
    ) USING (table_name)
    GROUP BY table_name
) JOIN ${severities} USING (status)
