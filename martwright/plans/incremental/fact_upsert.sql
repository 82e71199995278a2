SELECT order_id, product_id, customer_id, order_date, freight, unit_price, quantity, discount,
       amount::DOUBLE AS amount, inserted_at, updates
FROM ${fact_states} WHERE overwritten_at IS NULL
