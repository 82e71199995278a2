WITH states AS (
    SELECT order_id, product_id, unit_price, quantity, discount FROM ${sales_lines}
    UNION ALL BY NAME
    FROM order_details_delta
    SEMI JOIN products USING (product_id)
    SEMI JOIN ${sales_lines} USING (order_id, product_id)
    WHERE unit_price IS NOT NULL AND quantity IS NOT NULL AND discount IS NOT NULL
)
SELECT order_id, product_id, unit_price, quantity, discount,
       (unit_price::DECIMAL(24, 2) * quantity * (1 - discount))::DOUBLE AS amount,
       count(row_id) OVER (PARTITION BY order_id, product_id) AS corrections,
       loaded_at AS corrected_at
FROM states
QUALIFY row_number() OVER (
    PARTITION BY order_id, product_id ORDER BY loaded_at DESC NULLS LAST, row_id DESC) = 1
