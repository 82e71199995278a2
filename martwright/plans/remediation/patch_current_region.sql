WITH newest AS (
    SELECT customer_id, if(method = 'kept', NULL, f.region) AS patch
    FROM customers_delta JOIN ${fill_region_from_lookup} f
        ON entity = 'customers_delta' AND id = row_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC, row_id DESC) = 1
)
SELECT DISTINCT customer_id, region AS old_region, coalesce(patch, region) AS region,
       patch IS NOT NULL AS patched
FROM customers LEFT JOIN newest USING (customer_id)
