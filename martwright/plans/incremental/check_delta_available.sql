SELECT loaded_at, count(*) FILTER (kind = 1) AS customer_rows,
       count(*) FILTER (kind = 2) AS header_rows, count(*) FILTER (kind = 3) AS line_rows,
       if(count(DISTINCT kind) = 3, 'PASS', 'WARNING') AS status,
       count(order_date) AS dated_orders, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, if(dated_orders > 0, 'INFO', 'WARNING') AS date_status
FROM (
    SELECT loaded_at, 2 AS kind, order_date FROM order_headers_delta
    UNION ALL SELECT loaded_at, 1, NULL FROM customers_delta
    UNION ALL SELECT loaded_at, 3, NULL FROM order_details_delta
)
GROUP BY loaded_at
