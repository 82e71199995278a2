WITH dimension AS ${dim_geography}, sent AS (
    SELECT address, city, region, postal_code, coalesce(standard_name, country) AS country,
           min(loaded_at) AS first_loaded_at
    FROM (
        SELECT address, city, region, postal_code, country, loaded_at FROM customers_delta
        UNION SELECT ship_address, ship_city, ship_region, ship_postal_code, ship_country, loaded_at
        FROM order_headers_delta
    ) LEFT JOIN ${standard_names} ON country = short_name
    WHERE coalesce(address, city, country) IS NOT NULL
    GROUP BY ALL
)
SELECT (SELECT count(*) FROM dimension) + row_number() OVER (
           ORDER BY first_loaded_at, address NULLS FIRST, city NULLS FIRST, region NULLS FIRST,
                    postal_code NULLS FIRST, country NULLS FIRST) AS geography_key, *
FROM sent s LEFT JOIN ${country_figures} USING (country)
WHERE NOT EXISTS (
    FROM dimension d
    WHERE [d.address, d.city, d.region, d.postal_code, d.country]
        IS NOT DISTINCT FROM [s.address, s.city, s.region, s.postal_code, s.country]
)
