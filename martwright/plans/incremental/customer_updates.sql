-- Every customer row that counts, with its tracked values as one list. The first batch has no time.
SELECT c.* REPLACE (coalesce(standard_name, country) AS country),
       [address, city, contact_name, contact_title, coalesce(standard_name, country), postal_code,
        region] AS stored,
       list_transform(stored, lambda v: coalesce(v, '')) AS tracked
FROM (SELECT DISTINCT * FROM customers UNION ALL BY NAME FROM customers_delta) c
LEFT JOIN ${standard_names} ON country = short_name
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, loaded_at ORDER BY row_id DESC) = 1
