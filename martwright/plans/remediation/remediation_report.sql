WITH distinct_customers AS (SELECT DISTINCT * FROM customers), broken(category) AS (
    SELECT 'history' FROM ${customer_versions} WHERE valid_from > valid_to
    UNION ALL SELECT 'region' FROM customers_delta WHERE coalesce(region, '') = ''
    UNION ALL SELECT 'shipping' FROM order_headers_delta WHERE ship_region IS NULL
    UNION ALL SELECT 'shipping' FROM order_headers_delta WHERE ship_postal_code IS NULL
    UNION ALL SELECT 'geography' FROM distinct_customers WHERE coalesce(region, '') = ''
    UNION ALL SELECT 'geography' FROM suppliers WHERE coalesce(region, '') = ''
    UNION ALL SELECT 'geography' FROM employees WHERE coalesce(region, '') = ''
    UNION ALL SELECT 'geography' FROM ${standard_orders} WHERE ship_region IS NULL
    UNION ALL SELECT 'contact' FROM distinct_customers WHERE coalesce(fax, '') = ''
    UNION ALL SELECT 'contact' FROM suppliers WHERE coalesce(fax, '') = ''
    UNION ALL SELECT 'contact' FROM suppliers WHERE coalesce(home_page, '') = ''
    UNION ALL SELECT 'country' FROM country_stats WHERE minimum_wage IS NULL
), counts AS (
    SELECT category, coalesce(issues, 0) AS issues, coalesce(fixes, 0) AS fixes
    FROM (
        SELECT unnest(['history', 'region', 'shipping', 'geography', 'contact', 'country']) AS category
    )
    LEFT JOIN (SELECT category, count(*) AS issues FROM broken GROUP BY ALL) USING (category)
    LEFT JOIN (SELECT category, count(*) AS fixes FROM ${remediate_all} GROUP BY ALL) USING (category)
)
SELECT *,
       coalesce(100 * count(*) FILTER (fixes > 0) OVER ()
                / nullif(count(*) FILTER (issues > 0) OVER (), 0), 100) AS resolution_pct,
       coalesce(100 * sum(fixes) OVER () / nullif(sum(issues) OVER (), 0), 100) AS improvement_pct,
       CASE WHEN resolution_pct >= 83 THEN 'SUCCESS' WHEN resolution_pct >= 50 THEN 'PARTIAL_SUCCESS'
            ELSE 'FAILED' END AS status
FROM counts
