WITH per_order AS (
    SELECT order_id, order_date, ship_via, ship_country, freight, sum(freight) AS repeated,
           sum(amount) AS amount
    FROM ${sales_lines} SEMI JOIN code_lists ON list_name = 'shipper' AND id = ship_via
    WHERE freight > 0 AND order_date IS NOT NULL AND ship_country IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT year(order_date) AS year, quarter(order_date) AS quarter, ship_via AS shipper_id,
           ship_country AS country, count(*) AS shipments, sum(freight) AS paid,
           sum(repeated) AS repeated, sum(amount) AS sold
    FROM per_order GROUP BY ALL
)
SELECT year, quarter, shipper_id, country, shipments, paid::DOUBLE AS order_freight,
       repeated::DOUBLE AS line_freight, sold::DOUBLE AS total_sales,
       if(sold > 0, 100 * paid::DOUBLE / sold, 0) AS freight_pct,
       rank() OVER (PARTITION BY year, quarter ORDER BY if(
           sold > 0, (paid * 100)::HUGEINT * 1e22::HUGEINT // (sold * 1000000)::HUGEINT, 0
       )) AS cost_rank
FROM totals
