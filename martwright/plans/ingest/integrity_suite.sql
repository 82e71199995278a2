WITH counts(check_name, entity, column_name, total, violations) AS (
    SELECT 'referential', 'territory', 'parent_id', count(*), count(parent_id) FILTER (
        parent_id NOT IN (SELECT id FROM code_lists WHERE list_name = 'sales_region'))
    FROM code_lists WHERE list_name = 'territory'
    UNION ALL
    SELECT 'referential', 'products', 'category_id', count(*), count(category_id) FILTER (
        category_id NOT IN (SELECT id FROM code_lists WHERE list_name = 'category')) FROM products
    UNION ALL
    SELECT 'referential', 'products', 'supplier_id', count(*), count(supplier_id) FILTER (
        supplier_id NOT IN (SELECT supplier_id FROM suppliers)) FROM products
    UNION ALL
    SELECT 'referential', 'order_headers', 'customer_id', count(*), count(customer_id) FILTER (
        customer_id NOT IN (SELECT customer_id FROM customers)) FROM order_headers
    UNION ALL
    SELECT 'referential', 'order_headers', 'employee_id', count(*), count(employee_id) FILTER (
        employee_id NOT IN (SELECT employee_id FROM employees)) FROM order_headers
    UNION ALL
    SELECT 'referential', 'order_headers', 'ship_via', count(*), count(ship_via) FILTER (
        ship_via NOT IN (SELECT id FROM code_lists WHERE list_name = 'shipper')) FROM order_headers
    UNION ALL
    SELECT 'referential', 'order_details', 'order_id', count(*), count(order_id) FILTER (
        order_id NOT IN (SELECT order_id FROM order_headers)) FROM order_details
    UNION ALL
    SELECT 'referential', 'order_details', 'product_id', count(*), count(product_id) FILTER (
        product_id NOT IN (SELECT product_id FROM products)) FROM order_details
    UNION ALL
    SELECT 'not_null', 'customers', 'customer_id', count(*), count(*) - count(customer_id)
    FROM customers
    UNION ALL
    SELECT 'not_null', 'products', 'product_name', count(*), count(*) - count(product_name)
    FROM products
    UNION ALL
    SELECT 'not_null', 'order_headers', 'order_date', count(*), count(*) - count(order_date)
    FROM order_headers
    UNION ALL
    SELECT 'not_null', 'order_details', 'unit_price', count(*), count(*) - count(unit_price)
    FROM order_details
    UNION ALL
    SELECT 'not_null', 'order_details', 'quantity', count(*), count(*) - count(quantity)
    FROM order_details
)
SELECT *, if(violations > 0, 'FAIL', 'PASS') AS status,
       CASE WHEN violations = 0 THEN 'LOW' WHEN check_name = 'referential' THEN 'CRITICAL'
            ELSE 'HIGH' END AS severity,
       count(*) FILTER (violations > 0) OVER () AS failed_checks,
       if(failed_checks > 0, 'FAIL', 'PASS') AS suite_status
FROM counts
