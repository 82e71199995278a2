SELECT country, gdp,
       coalesce(s.minimum_wage, round(CASE
           WHEN gdp > 50000 THEN gdp::TEXT::DECIMAL(30, 12) * 0.0003
           WHEN gdp > 20000 THEN gdp::TEXT::DECIMAL(30, 12) * 0.0002
           WHEN gdp > 5000 THEN gdp::TEXT::DECIMAL(30, 12) * 0.0001
           WHEN gdp IS NOT NULL THEN 1 END, 2)::DOUBLE) AS minimum_wage,
       s.minimum_wage IS NULL AND gdp IS NOT NULL AS imputed
FROM country_stats s
