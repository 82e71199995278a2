WITH known AS (
    SELECT trim(country, E' \t\r\n') AS name FROM country_stats WHERE country IS NOT NULL
)
SELECT table_name, country, standard_country, count(*) AS row_count,
       trim(country, E' \t\r\n') IN (FROM known) AS matched_before,
       trim(standard_country, E' \t\r\n') IN (FROM known) AS matched_after
FROM ${country_mentions}
GROUP BY table_name, country, standard_country
