-- The distinct first-batch lines with their amount and their order.
SELECT *, unit_price::DECIMAL(24, 2) * quantity * (1 - discount) AS amount
FROM (SELECT DISTINCT * FROM order_details) JOIN ${standard_orders} USING (order_id)
