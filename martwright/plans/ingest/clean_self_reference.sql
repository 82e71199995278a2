SELECT e.employee_id, m.employee_id AS reports_to,
       e.reports_to IS NOT NULL AND m.employee_id IS NULL AS cleared
FROM employees e LEFT JOIN employees m ON m.employee_id = e.reports_to
