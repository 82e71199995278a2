WITH cells AS (
    SELECT order_id, product_id, unnest(['unit_price', 'quantity']) AS measure,
           unnest([unit_price, quantity])::DECIMAL(20, 2) AS v
    FROM (SELECT DISTINCT * FROM order_details)
), quartiles AS (
    SELECT product_id, measure, list(v ORDER BY v)[ceil(count(*) / 4)::INT] AS lo,
           list(v ORDER BY v)[ceil(3 * count(*) / 4)::INT] AS hi,
           greatest(hi - lo, abs(hi) * 0.1) AS spread
    FROM cells GROUP BY product_id, measure HAVING count(*) >= 8
)
SELECT order_id, product_id, measure, v::DOUBLE AS value, lo::DOUBLE AS q1, hi::DOUBLE AS q3,
       if(v < lo, 'low', 'high') AS side
FROM cells JOIN quartiles USING (product_id, measure)
WHERE v NOT BETWEEN lo - 3 * spread AND hi + 3 * spread
