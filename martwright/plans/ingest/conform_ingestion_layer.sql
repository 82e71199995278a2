WITH pairs AS (
    FROM (SELECT DISTINCT employee_id, unnest(territory_ids) AS territory_id FROM employees)
    WHERE territory_id IS NOT NULL
), sources(entity, source_rows) AS (
    SELECT 'order_details', count(*) FROM (SELECT DISTINCT * FROM order_details)
    UNION ALL SELECT 'order_headers', count(*) FROM (SELECT DISTINCT * FROM order_headers)
    UNION ALL SELECT 'customers', count(*) FROM (SELECT DISTINCT * FROM customers)
    UNION ALL SELECT 'country_stats', count(*) FROM (SELECT DISTINCT * FROM country_stats)
    UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'suppliers', count(*) FROM suppliers
    UNION ALL SELECT 'employees', count(*) FROM employees
    UNION ALL SELECT 'employee_territories', count(*) FROM pairs
    UNION ALL
    SELECT list_name, count(id)
    FROM (SELECT unnest(['category', 'shipper', 'sales_region', 'territory']) AS list_name)
    LEFT JOIN code_lists USING (list_name) GROUP BY list_name
), rejects(entity, n) AS (
    SELECT entity, count(*) FROM ${foreign_key_rejects} GROUP BY entity
    UNION ALL
    SELECT 'territory', count(parent_id) FROM code_lists
    WHERE list_name = 'territory'
      AND parent_id NOT IN (SELECT id FROM code_lists WHERE list_name = 'sales_region')
    UNION ALL
    SELECT 'employee_territories', count(*)
    FROM pairs ANTI JOIN ${drop_orphan_territories} USING (employee_id, territory_id)
)
SELECT entity, source_rows, source_rows - coalesce(n, 0) AS promoted, coalesce(n, 0) AS rejected,
       CASE entity WHEN 'employees' THEN (
           SELECT count(reports_to) FROM employees
           WHERE reports_to NOT IN (SELECT employee_id FROM employees)
       ) ELSE 0 END AS cleared,
       CASE WHEN source_rows = 0 THEN 'WARNING'
            WHEN n > 0 AND entity <> 'employee_territories' THEN 'FAIL' ELSE 'PASS' END AS status
FROM sources LEFT JOIN rejects USING (entity)
