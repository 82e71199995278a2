SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, company_name,
       contact_name, contact_title, address, city, region, postal_code,
       coalesce(standard_name, country) AS country,
       DATE '2024-01-01' AS valid_from, NULL::DATE AS valid_to, true AS is_current
FROM (SELECT DISTINCT * FROM customers) LEFT JOIN ${standard_names} ON country = short_name
