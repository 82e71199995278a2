-- The delta suite's results without their run ids.
WITH cells AS (FROM ${critical_cells} WHERE loaded_at IS NOT NULL),
measured(loaded_at, table_name, check_name, value, status) AS (
    SELECT loaded_at, table_name, 'min_rows', max(total)::DOUBLE, 'PASS' FROM cells GROUP BY 1, 2
    UNION ALL
    SELECT loaded_at, table_name, 'completeness', 100 * sum(filled) / sum(total) AS score,
           CASE WHEN score >= 95 THEN 'PASS' WHEN score >= 80 THEN 'WARNING' ELSE 'FAIL' END
    FROM cells GROUP BY 1, 2
    UNION ALL
    SELECT loaded_at, table_name, 'unique_key', coalesce(sum(n) FILTER (n > 1), 0) AS repeats,
           CASE WHEN repeats = 0 THEN 'PASS' WHEN repeats * 100 < sum(n) THEN 'WARNING'
                ELSE 'FAIL' END
    FROM (SELECT loaded_at, table_name, key, count(key) AS n FROM ${business_keys} GROUP BY ALL)
    WHERE loaded_at IS NOT NULL GROUP BY 1, 2
    UNION ALL
    SELECT loaded_at, table_name, 'missing_' || column_name, missing_pct, status
    FROM ${check_missing_rates}
    UNION ALL
    SELECT loaded_at, 'order_headers_delta', 'ship_dates',
           count(*) FILTER (shipped_date < order_date) AS early, if(early > 0, 'FAIL', 'PASS')
    FROM order_headers_delta GROUP BY 1
)
FROM measured JOIN ${severities} USING (status)
UNION ALL
SELECT loaded_at, 'order_details_delta', 'range_' || column_name, violations, status, severity
FROM ${check_numeric_ranges} WHERE loaded_at IS NOT NULL
