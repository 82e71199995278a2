WITH places AS (
    SELECT DISTINCT address, city, region, postal_code, coalesce(standard_name, country) AS country
    FROM (
        SELECT address, city, region, postal_code, country FROM customers
        UNION SELECT address, city, region, postal_code, country FROM employees
        UNION SELECT address, city, region, postal_code, country FROM suppliers
        UNION SELECT ship_address, ship_city, ship_region, ship_postal_code, ship_country
        FROM order_headers
    ) LEFT JOIN ${standard_names} ON country = short_name
    WHERE coalesce(address, city, country) IS NOT NULL
)
SELECT row_number() OVER (ORDER BY address NULLS FIRST, city NULLS FIRST, region NULLS FIRST,
                          postal_code NULLS FIRST, country NULLS FIRST) AS geography_key, *
FROM places LEFT JOIN ${country_figures} USING (country)
