WITH entries AS ${region_map}, unmapped AS (
    SELECT country, count(*) AS row_count
    FROM (SELECT country FROM ${country_mentions} UNION ALL SELECT country FROM customers_delta)
    WHERE country <> '' AND country NOT IN (SELECT name FROM entries)
    GROUP BY country
)
SELECT country, row_count, arg_min(name, position) AS matched_name,
       arg_min(mapped, position) AS region
FROM unmapped LEFT JOIN entries
    ON contains(upper(name), upper(country)) OR contains(upper(country), upper(name))
GROUP BY ALL
