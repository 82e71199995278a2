WITH areas AS (
    FROM ${dim_geography}
    QUALIFY geography_key = min(geography_key) OVER (PARTITION BY address, city, country)
), totals AS (
    SELECT year(order_date) AS year, quarter(order_date) AS quarter, id AS shipper_id,
           name AS shipper_name, detail AS shipper_phone, country, region, city, density, gdp,
           count(DISTINCT order_id) AS shipments, sum(freight) AS paid,
           sum(quantity)::BIGINT AS units, sum(amount) AS sold
    FROM ${sales_lines}
    JOIN code_lists ON list_name = 'shipper' AND id = ship_via
    JOIN areas ON address = ship_address AND city = ship_city AND country = ship_country
    WHERE freight > 0 AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT year, quarter, shipper_id, shipper_name, shipper_phone, country, region, city, shipments,
       paid::DOUBLE AS total_freight, paid::DOUBLE / shipments AS freight_per_shipment, units,
       sold::DOUBLE AS total_sales, if(sold > 0, 100 * paid::DOUBLE / sold, 0) AS freight_pct,
       density AS avg_density, gdp AS avg_gdp,
       -- A share too small for the integer digits is still above no share at all.
       rank() OVER (PARTITION BY year, quarter ORDER BY digits, if(digits = 0, freight_pct, 0))
           AS cost_rank,
       rank() OVER (PARTITION BY year, quarter ORDER BY units DESC) AS volume_rank
FROM (
    SELECT *, if(sold > 0, (paid * 100)::HUGEINT * 1e22::HUGEINT // (sold * 1000000)::HUGEINT, 0)
        AS digits
    FROM totals
)
