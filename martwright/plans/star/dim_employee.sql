SELECT row_number() OVER (ORDER BY e.employee_id) AS employee_key, e.employee_id,
       e.first_name || ' ' || e.last_name AS full_name, e.title, e.birth_date, e.hire_date,
       (epoch_us(e.hire_date) - epoch_us(e.birth_date)) // 31557600000000 AS age_at_hire,
       e.city, e.region, coalesce(standard_name, e.country) AS country,
       m.employee_id AS manager_id, m.first_name || ' ' || m.last_name AS manager_name
FROM employees e
LEFT JOIN employees m ON m.employee_id = e.reports_to
LEFT JOIN ${standard_names} ON e.country = short_name
