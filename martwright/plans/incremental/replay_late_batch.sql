WITH batches AS (
    SELECT loaded_at FROM customers_delta UNION SELECT loaded_at FROM order_headers_delta
    UNION SELECT loaded_at FROM order_details_delta
), late AS (
    FROM batches QUALIFY row_number() OVER (ORDER BY loaded_at) = (count(*) OVER () + 1) // 2
), punctual_customers AS (FROM customers_delta ANTI JOIN late USING (loaded_at)),
punctual_headers AS (FROM order_headers_delta ANTI JOIN late USING (loaded_at)),
punctual_lines AS (FROM order_details_delta ANTI JOIN late USING (loaded_at)),
first_run AS (
    WITH customers_delta AS (FROM punctual_customers), order_headers_delta AS (FROM punctual_headers),
         order_details_delta AS (FROM punctual_lines)
    SELECT order_id, product_id, amount::DOUBLE AS amount_before, version AS version_before
    FROM ${merged_facts}
)
SELECT order_id, product_id, v.customer_id, v.version, valid_from, valid_to, order_date, freight,
       unit_price, quantity, discount, amount::DOUBLE AS amount, inserted_at, updates,
       amount_before, version_before
FROM ${merged_facts} f LEFT JOIN first_run USING (order_id, product_id)
FULL JOIN ${customer_versions} v ON v.customer_id = f.customer_id AND v.version = f.version
