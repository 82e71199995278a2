-- The first-batch lines that count for monthly sales, with their cell.
SELECT year(order_date) AS year, month(order_date) AS month, category_name,
       ship_country AS country, order_id, amount
FROM ${sales_lines} JOIN ${product_categories} USING (product_id)
WHERE order_date IS NOT NULL AND ship_address || ship_city || ship_country IS NOT NULL
