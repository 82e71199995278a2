-- The first usable map entry of each name.
SELECT name, arg_min(detail, id) AS mapped, min(id) AS position
FROM code_lists WHERE list_name = 'country_region' AND name <> '' AND detail <> ''
GROUP BY name
