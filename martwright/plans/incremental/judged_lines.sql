-- Every delta line with its batch's header and its outcome: update, insert or a reject reason.
WITH headers AS (
    FROM order_headers_delta LEFT JOIN ${standard_names} ON ship_country = short_name
    QUALIFY row_number() OVER (PARTITION BY loaded_at, order_id ORDER BY row_id DESC) = 1
), screened AS (
    SELECT l.*, h.customer_id, h.employee_id, h.order_date, h.freight, h.ship_via, h.ship_address,
           h.ship_city, h.row_id AS header_row_id,
           coalesce(h.standard_name, h.ship_country) AS ship_country,
           l.order_id IS NULL OR product_id IS NULL OR unit_price IS NULL OR quantity IS NULL
               OR discount IS NULL AS has_null,
           CASE WHEN has_null THEN 'null_field'
                WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
                WHEN l.row_id < max(l.row_id) OVER (
                    PARTITION BY l.loaded_at, l.order_id, product_id, has_null) THEN 'superseded'
           END AS fault,
           CASE WHEN h.row_id IS NULL THEN 'no_header'
                WHEN order_date IS NULL THEN 'no_date'
                WHEN NOT EXISTS (FROM customers c WHERE c.customer_id = h.customer_id)
                 AND NOT EXISTS (FROM customers_delta c
                                 WHERE c.customer_id = h.customer_id AND c.loaded_at <= l.loaded_at)
                THEN 'unknown_customer' END AS obstacle,
           EXISTS (FROM order_details d JOIN order_headers USING (order_id)
                   WHERE d.order_id = l.order_id AND d.product_id = l.product_id) AS in_first_batch
    FROM order_details_delta l
    LEFT JOIN headers h ON h.loaded_at = l.loaded_at AND h.order_id = l.order_id
)
SELECT *, unit_price::DECIMAL(24, 2) * quantity * (1 - discount) AS amount,
       min(loaded_at) FILTER (fault IS NULL AND obstacle IS NULL AND NOT in_first_batch)
           OVER (PARTITION BY order_id, product_id) AS inserted_at,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN in_first_batch OR inserted_at < loaded_at THEN 'update'
            ELSE coalesce(obstacle, 'insert') END AS outcome
FROM screened
