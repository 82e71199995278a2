-- The distinct first-batch orders with a standard ship country.
SELECT DISTINCT h.* REPLACE (coalesce(standard_name, ship_country) AS ship_country)
FROM order_headers h LEFT JOIN ${standard_names} ON ship_country = short_name
