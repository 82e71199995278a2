SELECT order_id, product_id, resent_at,
       (unit_price::DECIMAL(24, 2) * quantity * (1 - discount))::DOUBLE AS amount
FROM (SELECT DISTINCT * FROM order_details) d JOIN (
    SELECT order_id, max(loaded_at) AS resent_at
    FROM order_headers_delta SEMI JOIN order_details_delta USING (order_id, loaded_at)
    GROUP BY order_id
) USING (order_id)
WHERE NOT EXISTS (
    FROM order_details_delta l
    WHERE l.order_id = d.order_id AND l.product_id = d.product_id AND l.loaded_at = resent_at
)
