-- The sales facts without their sale_key, which may be any unique positive number.
SELECT order_id, product_id,
       customer_key, product_key, employee_key, strftime(order_date, '%Y%m%d')::INT AS date_key,
       geography_key, shipper_key, f.unit_price, quantity, discount, freight,
       amount::DOUBLE AS amount
FROM ${sales_lines} f
LEFT JOIN ${dim_customer} USING (customer_id)
LEFT JOIN ${dim_product} USING (product_id)
LEFT JOIN ${dim_employee} USING (employee_id)
LEFT JOIN (
    SELECT id AS ship_via, row_number() OVER (ORDER BY id) AS shipper_key
    FROM code_lists WHERE list_name = 'shipper'
) USING (ship_via)
LEFT JOIN (
    SELECT address AS ship_address, city AS ship_city, country AS ship_country,
           min(geography_key) AS geography_key
    FROM ${dim_geography} GROUP BY ALL
) USING (ship_address, ship_city, ship_country)
