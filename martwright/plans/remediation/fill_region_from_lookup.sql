SELECT entity, id, region AS old_region, coalesce(nullif(region, ''), mapped, fallback) AS region,
       CASE WHEN old_region <> '' THEN 'kept' WHEN mapped IS NULL THEN 'default'
            ELSE 'mapped' END AS method
FROM (
    SELECT 'customers_delta' AS entity, row_id AS id, region, country, 'Unknown Region' AS fallback
    FROM customers_delta
    UNION ALL SELECT 'suppliers', supplier_id, region, country, 'Business Region' FROM suppliers
    UNION ALL SELECT 'employees', employee_id, region, country, 'Corporate Region' FROM employees
) LEFT JOIN ${region_map} ON name = country
