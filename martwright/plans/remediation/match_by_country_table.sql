SELECT country, city, matched_country,
       if(matched_country IS NULL, NULL, coalesce(mapped, 'Global Region')) AS region
FROM (
    SELECT c.country, c.city, min(s.country) AS matched_country
    FROM (SELECT DISTINCT country, city FROM customers) c LEFT JOIN country_stats s
        ON contains(upper(s.country), upper(nullif(c.country, '')))
        OR contains(upper(s.largest_city), upper(nullif(c.city, '')))
    GROUP BY ALL
) LEFT JOIN ${region_map} ON name = matched_country
