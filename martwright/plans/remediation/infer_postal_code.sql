WITH headers AS ${standard_orders}, donors AS (FROM headers WHERE ship_postal_code <> ''),
by_address AS (
    SELECT ship_address, ship_city, ship_country, ship_postal_code AS code, count(*) AS n
    FROM donors GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (
        PARTITION BY ship_address, ship_city, ship_country ORDER BY n DESC, code) = 1
), by_city AS (
    SELECT ship_city, ship_country, ship_postal_code AS code, count(*) AS n
    FROM donors GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY ship_city, ship_country ORDER BY n DESC, code) = 1
)
SELECT order_id, coalesce(a.code, c.code) AS ship_postal_code,
       CASE WHEN a.n > 0 THEN 'address' WHEN c.n > 0 THEN 'city' ELSE 'none' END AS method,
       coalesce(a.n, c.n, 0) AS support
FROM headers h
LEFT JOIN by_address a USING (ship_address, ship_city, ship_country)
LEFT JOIN by_city c USING (ship_city, ship_country)
WHERE coalesce(h.ship_postal_code, '') = ''
