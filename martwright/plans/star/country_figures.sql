-- One row of statistics per country.
SELECT country, max(density) AS density, max(gdp) AS gdp, max(life_expectancy) AS life_expectancy
FROM country_stats GROUP BY country
