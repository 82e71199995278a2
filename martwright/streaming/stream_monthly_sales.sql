SELECT year, month, category_name, country, count(*) AS line_count,
       sum(amount)::DOUBLE AS total_sales
FROM ${monthly_lines} GROUP BY ALL
