SELECT coalesce(table_name, 'all_tables') AS table_name, check_name, count(DISTINCT name) AS names,
       count(DISTINCT name) FILTER (NOT matched) AS unmatched,
       if(unmatched > 0, 'WARNING', 'PASS') AS status
FROM (
    SELECT table_name, 'unmatched_countries_' || unnest(['before', 'after']) AS check_name,
           trim(unnest([country, standard_country]), E' \t\r\n') AS name,
           unnest([matched_before, matched_after]) AS matched
    FROM ${link_country_data}
) links
GROUP BY check_name, ROLLUP (links.table_name)
