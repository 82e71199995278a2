WITH bad_products AS (
    SELECT product_id, 'category_id' AS reason FROM products
    WHERE category_id IS NOT NULL
      AND category_id NOT IN (SELECT id FROM code_lists WHERE list_name = 'category')
    UNION
    SELECT product_id, 'supplier_id' FROM products
    WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers)
), bad_orders AS (
    SELECT order_id, 'customer_id' AS reason FROM order_headers
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
    UNION
    SELECT order_id, 'employee_id' FROM order_headers
    WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees)
    UNION
    SELECT order_id, 'ship_via' FROM order_headers
    WHERE ship_via IS NOT NULL
      AND ship_via NOT IN (SELECT id FROM code_lists WHERE list_name = 'shipper')
), faults AS (
    SELECT 'products' AS entity, NULL::BIGINT AS order_id, product_id, reason, false AS cascaded
    FROM bad_products
    UNION
    SELECT 'order_headers', order_id, NULL, reason, false FROM bad_orders
    UNION
    SELECT 'order_details', order_id, product_id, 'order_id',
           order_id IN (SELECT order_id FROM order_headers) AS cascaded
    FROM order_details WHERE NOT cascaded OR order_id IN (SELECT order_id FROM bad_orders)
    UNION
    SELECT 'order_details', order_id, product_id, 'product_id',
           product_id IN (SELECT product_id FROM products) AS cascaded
    FROM order_details WHERE NOT cascaded OR product_id IN (SELECT product_id FROM bad_products)
)
SELECT entity, order_id, product_id, list(reason ORDER BY reason) AS reasons,
       bool_and(cascaded) AS cascaded
FROM faults GROUP BY ALL
