WITH ends AS (
    SELECT employee_id, count(*) - 1 AS steps, bool_or(next_up IS NULL) AS rooted,
           bool_or(next_up = employee_id) AS returns,
           max(above) FILTER (
               next_up IS NULL OR next_up NOT IN (SELECT employee_id FROM employees)) AS top_id
    FROM ${manager_chains} GROUP BY employee_id
)
SELECT employee_id,
       CASE WHEN rooted THEN 'rooted' WHEN top_id IS NOT NULL THEN 'orphaned'
            WHEN returns THEN 'in_cycle' ELSE 'under_cycle' END AS state,
       top_id, if(top_id IS NULL, NULL, steps) AS depth,
       (SELECT count(*) FROM employees r
        WHERE r.reports_to = e.employee_id AND r.employee_id <> e.employee_id) AS direct_reports
FROM ends e
