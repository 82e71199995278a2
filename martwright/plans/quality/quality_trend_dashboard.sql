WITH results AS (
    SELECT *, list_position(['PASS', 'WARNING', 'FAIL'], status) AS badness
    FROM ${delta_check_results}
)
SELECT loaded_at, table_name, check_name, value, status, lag(status) OVER w AS previous_status,
       value - lag(value) OVER w AS value_change,
       CASE sign(badness - lag(badness) OVER w) WHEN -1 THEN 'better' WHEN 0 THEN 'same'
            WHEN 1 THEN 'worse' ELSE 'first' END AS trend,
       length(regexp_extract(string_agg(status[1], '') OVER w, 'F*$')) AS fail_streak
FROM results WINDOW w AS (PARTITION BY table_name, check_name ORDER BY loaded_at)
