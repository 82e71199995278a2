SELECT employee_id, territory_id, t.detail AS territory_description, r.name AS region_description
FROM (SELECT DISTINCT employee_id, unnest(territory_ids) AS territory_id FROM employees)
JOIN code_lists t ON t.list_name = 'territory' AND t.name = territory_id
LEFT JOIN code_lists r ON r.list_name = 'sales_region' AND r.id = t.parent_id
WHERE t.parent_id IS NULL OR r.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY employee_id, territory_id ORDER BY t.id) = 1
