SELECT DISTINCT customer_id, coalesce(mapped, f.region, w.region, 'International Region') AS region,
       CASE WHEN mapped IS NOT NULL THEN 'DIRECT_MAPPING'
            WHEN f.region IS NOT NULL THEN 'FUZZY_MATCHING'
            WHEN w.region IS NOT NULL THEN 'WORLD_DATA_ENRICHMENT'
            ELSE 'DEFAULT_ASSIGNMENT' END AS method
FROM customers c
LEFT JOIN ${region_map} ON name = c.country
LEFT JOIN ${match_country_by_containment} f ON f.country = c.country
JOIN ${match_by_country_table} w
    ON w.country IS NOT DISTINCT FROM c.country AND w.city IS NOT DISTINCT FROM c.city
WHERE coalesce(c.region, '') = ''
