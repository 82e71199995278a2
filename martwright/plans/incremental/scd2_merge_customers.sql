SELECT row_number() OVER (ORDER BY loaded_at NULLS FIRST, customer_id) AS customer_key,
       customer_id, version, company_name, contact_name, contact_title, address, city, region,
       postal_code, country, valid_from, valid_to, is_current
FROM ${customer_versions}
