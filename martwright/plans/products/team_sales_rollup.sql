SELECT above AS employee_id,
       coalesce(sum(sales) FILTER (c.employee_id = above), 0)::DOUBLE AS own_sales,
       count(*) AS team_size, coalesce(sum(sales), 0)::DOUBLE AS team_sales
FROM ${manager_chains} c
LEFT JOIN (SELECT employee_id, sum(amount) AS sales FROM ${sales_lines} GROUP BY ALL)
    USING (employee_id)
GROUP BY above
