SELECT DISTINCT order_id, customer_id, coalesce(h.ship_region, i.region, c.region) AS ship_region,
       h.ship_region IS NULL AND c.company_name IS NOT NULL AS inherited
FROM order_headers h
LEFT JOIN (SELECT DISTINCT * FROM customers) c USING (customer_id)
LEFT JOIN ${infer_customer_region} i USING (customer_id)
