SELECT year, month, category_name, country, sum(amount)::DOUBLE AS total_sales
FROM ${monthly_lines} GROUP BY ALL
