SELECT year, month, category_name, country, sum(amount)::DOUBLE AS total_sales,
       count(DISTINCT order_id) AS order_count
FROM ${monthly_lines}
GROUP BY ROLLUP (year, month), CUBE (category_name, country)
HAVING count(*) > 0
