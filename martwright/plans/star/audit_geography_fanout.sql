SELECT address, city, country, places, count(order_id) AS facts,
       facts * (places - 1) AS extra_facts
FROM (SELECT address, city, country, count(*) AS places FROM ${dim_geography} GROUP BY ALL)
LEFT JOIN ${sales_lines} ON address = ship_address AND city = ship_city AND country = ship_country
WHERE places > 1 AND address || city || country IS NOT NULL
GROUP BY address, city, country, places
