-- Every state that a fact has had, from the batch that set it until the one that overwrote it.
SELECT order_id, product_id, first(customer_id) OVER w AS customer_id,
       first(employee_id) OVER w AS employee_id, first(order_date) OVER w AS order_date,
       first(freight) OVER w AS freight, first(ship_via) OVER w AS ship_via,
       first(ship_address) OVER w AS ship_address,
       first(ship_city) OVER w AS ship_city, first(ship_country) OVER w AS ship_country,
       unit_price, quantity, discount, amount, inserted_at, row_number() OVER w - 1 AS updates,
       loaded_at AS set_at, lead(loaded_at) OVER w AS overwritten_at
FROM (
    FROM ${sales_lines}
    UNION ALL BY NAME FROM ${judged_lines} WHERE outcome IN ('update', 'insert')
)
WINDOW w AS (PARTITION BY order_id, product_id ORDER BY loaded_at NULLS FIRST)
