SELECT loaded_at::DATE AS load_day, count(*) AS total,
       count(*) FILTER (trim(coalesce(ship_postal_code, ''), ' ') = '') AS missing_postal_codes,
       count(*) FILTER (shipped_date < order_date) AS early_shipments,
       count(*) FILTER (
           employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees)
           OR ship_via IS NOT NULL
              AND ship_via NOT IN (SELECT id FROM code_lists WHERE list_name = 'shipper')
       ) AS broken_references,
       CASE WHEN early_shipments > 0 OR broken_references > 0 OR missing_postal_codes * 10 >= total
            THEN 'FAIL' WHEN missing_postal_codes > 0 THEN 'WARNING' ELSE 'PASS' END AS status
FROM order_headers_delta GROUP BY load_day
