WITH sent AS (
    SELECT loaded_at, customer_id, f.region, postal_code
    FROM customers_delta JOIN ${fill_region_from_lookup} f
        ON entity = 'customers_delta' AND id = row_id
    QUALIFY row_number() OVER (PARTITION BY customer_id, loaded_at ORDER BY row_id DESC) = 1
)
SELECT row_id, order_id, coalesce(h.ship_region, region) AS ship_region,
       coalesce(h.ship_postal_code, postal_code) AS ship_postal_code,
       h.ship_region IS NULL AND region IS NOT NULL AS region_filled,
       h.ship_postal_code IS NULL AND postal_code IS NOT NULL AS postal_code_filled,
       shipped_date IS NULL AS pending
FROM order_headers_delta h LEFT JOIN sent USING (loaded_at, customer_id)
