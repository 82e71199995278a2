WITH measures(entity, column_name, vs) AS (
    SELECT 'order_details', unnest(['unit_price', 'quantity', 'discount']),
           unnest([list(unit_price::DOUBLE), list(quantity::DOUBLE), list(discount::DOUBLE)])
    FROM order_details
    UNION ALL
    SELECT 'order_details_delta', unnest(['unit_price', 'quantity', 'discount']),
           unnest([list(unit_price::DOUBLE), list(quantity::DOUBLE), list(discount::DOUBLE)])
    FROM order_details_delta
    UNION ALL SELECT 'order_headers', 'freight', list(freight::DOUBLE) FROM order_headers
    UNION ALL SELECT 'order_headers_delta', 'freight', list(freight::DOUBLE) FROM order_headers_delta
    UNION ALL
    SELECT 'products', unnest(['unit_price', 'units_in_stock']),
           unnest([list(unit_price::DOUBLE), list(units_in_stock::DOUBLE)])
    FROM products
)
SELECT entity, column_name,
       unnest(['rows', 'nulls', 'distinct', 'min', 'max', 'mean', 'stddev', 'median']) AS metric,
       unnest([len(v), len(v) - list_count(v), list_unique(v), list_min(v), list_max(v),
               list_avg(v), list_stddev_samp(v), list_median(v)]) AS value
FROM (SELECT *, coalesce(vs, []) AS v FROM measures)
