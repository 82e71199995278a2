SELECT loaded_at, column_name, count(*) AS total, count(*) FILTER (low) AS too_low,
       count(*) FILTER (high) AS too_high, too_low + too_high AS violations,
       if(violations > 0, 'FAIL', 'PASS') AS status, if(violations > 0, 'MEDIUM', 'LOW') AS severity
FROM (
    SELECT loaded_at, unnest(['unit_price', 'quantity', 'discount']) AS column_name,
           unnest([unit_price < 0, quantity < 1, discount < 0]) AS low,
           unnest([false, quantity > 1000, discount > 1]) AS high
    FROM (FROM order_details UNION ALL BY NAME FROM order_details_delta)
)
GROUP BY loaded_at, column_name
