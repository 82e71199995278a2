WITH filled_shipping AS ${fill_shipping}, counts(issue, before_count, after_count, status) AS (
    SELECT 'inverted_intervals', count(*) FILTER (valid_from > old_valid_to),
           count(*) FILTER (valid_from > valid_to) AS remaining, if(remaining > 0, 'FAIL', 'PASS')
    FROM ${repair_scd2_dates}
    UNION ALL
    SELECT 'missing_regions', count(*) FILTER (coalesce(old_region, '') = ''),
           count(*) FILTER (coalesce(region, '') = '') AS remaining,
           if(remaining > 0, 'WARNING', 'PASS')
    FROM ${fill_region_from_lookup} WHERE entity = 'customers_delta'
    UNION ALL
    SELECT unnest(['null_ship_region', 'null_ship_postal_code', 'null_shipped_date']),
           count(*) - unnest([count(h.ship_region), count(h.ship_postal_code), count(shipped_date)]),
           count(*) - unnest([count(f.ship_region), count(f.ship_postal_code), count(shipped_date)]),
           'INFO'
    FROM order_headers_delta h JOIN filled_shipping f USING (row_id)
)
FROM counts
UNION ALL
SELECT 'total', sum(before_count)::BIGINT, sum(after_count)::BIGINT,
       max(status) FILTER (issue = 'inverted_intervals')
FROM counts WHERE issue <> 'null_shipped_date'
