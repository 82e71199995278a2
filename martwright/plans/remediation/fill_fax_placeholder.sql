SELECT entity, id,
       coalesce(nullif(c.fax, ''), CASE
           WHEN country = 'Germany' THEN '+49-XXX-XXXXXXX'
           WHEN country IN ('USA', 'United States') THEN '+1-XXX-XXX-XXXX'
           WHEN country = 'France' THEN '+33-X-XX-XX-XX-XX'
           WHEN country IN ('UK', 'United Kingdom') THEN '+44-XXX-XXX-XXXX'
           ELSE '+XX-XXX-XXXXXXX' END || mark) AS fax,
       coalesce(c.fax, '') = '' AS is_generated
FROM (
    SELECT 'customers' AS entity, customer_id AS id, country, fax, ' (Auto-generated)' AS mark
    FROM customers
    UNION SELECT 'suppliers', supplier_id::TEXT, country, fax, ' (Generated)' FROM suppliers
) c
