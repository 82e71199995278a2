SELECT year(order_date) AS year, quarter(order_date) AS quarter, ship_country AS country,
       r.ship_region AS region, count(DISTINCT order_id) AS order_count,
       sum(amount)::DOUBLE AS total_sales,
       coalesce(sum(amount) FILTER (inherited), 0)::DOUBLE AS repaired_sales
FROM ${sales_lines} JOIN ${inherit_ship_region} r USING (order_id)
WHERE order_date IS NOT NULL AND ship_country IS NOT NULL
GROUP BY ALL
