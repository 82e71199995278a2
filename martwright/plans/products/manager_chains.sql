-- Every employee with themselves and each manager above them.
WITH RECURSIVE chain(employee_id, above, next_up) AS (
    SELECT employee_id, employee_id, reports_to FROM employees
    UNION
    SELECT c.employee_id, m.employee_id, m.reports_to
    FROM chain c JOIN employees m ON m.employee_id = c.next_up
)
FROM chain
