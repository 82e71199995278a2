WITH counts(table_name, n, unresolved) AS (
    SELECT 'dim_date', count(*), 0 FROM ${dim_date}
    UNION ALL SELECT 'dim_customer', count(*), 0 FROM ${dim_customer}
    UNION ALL SELECT 'dim_product', count(*), 0 FROM products
    UNION ALL SELECT 'dim_employee', count(*), 0 FROM employees
    UNION ALL SELECT 'dim_geography', count(*), 0 FROM ${dim_geography}
    UNION ALL SELECT 'dim_shipper', count(*), 0 FROM code_lists WHERE list_name = 'shipper'
    UNION ALL
    SELECT 'fact_sales', count(*), count(*) FILTER (
        customer_key + product_key + employee_key + date_key + geography_key + shipper_key IS NULL)
    FROM ${keyed_sales}
), gated AS (
    SELECT *, EXISTS (FROM order_details WHERE unit_price < 0 OR quantity < 0) AS blocked FROM counts
)
SELECT table_name, if(blocked, 0, n) AS row_count, if(blocked, 0, unresolved) AS unresolved_rows,
       CASE WHEN blocked THEN 'BLOCKED' WHEN n = 0 AND table_name = 'fact_sales' THEN 'FAIL'
            WHEN n = 0 OR unresolved > 0 THEN 'WARNING' ELSE 'PASS' END AS status
FROM gated
