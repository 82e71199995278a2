-- The run log of the delta checks, without its ids and clock times.
SELECT loaded_at, count(DISTINCT table_name) AS tables_present,
       (sum(value) FILTER (check_name = 'min_rows'))::BIGINT AS rows_checked,
       count(*) FILTER (status = 'PASS') AS passed, count(*) FILTER (status = 'WARNING') AS warned,
       count(*) FILTER (status = 'FAIL') AS failed,
       CASE WHEN failed > 0 THEN 'FAILED' WHEN tables_present < 3 THEN 'PARTIAL'
            WHEN warned > 0 THEN 'SUCCESS_WITH_WARNINGS' ELSE 'SUCCESS' END AS outcome
FROM ${delta_check_results} GROUP BY loaded_at
