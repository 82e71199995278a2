WITH earlier AS (
    SELECT year, month, category_name, country, sum(amount) AS was FROM ${monthly_lines} GROUP BY ALL
), later AS (
    SELECT year(order_date) AS year, month(order_date) AS month, category_name,
           ship_country AS country, sum(amount) AS now
    FROM ${fact_states} JOIN ${product_categories} USING (product_id)
    WHERE overwritten_at IS NULL AND order_date IS NOT NULL
      AND ship_address || ship_city || ship_country IS NOT NULL
    GROUP BY ALL
)
SELECT year, month, category_name, country, was::DOUBLE AS sales_before, now::DOUBLE AS total_sales,
       CASE WHEN was IS NULL THEN 'new' WHEN was = now THEN 'same' ELSE 'changed' END AS movement
FROM later LEFT JOIN earlier USING (year, month, category_name, country)
