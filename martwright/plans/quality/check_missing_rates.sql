SELECT *,
       CASE WHEN column_name = 'region' THEN if(missing > 0, 'CRITICAL', NULL)
            ELSE if(missing_pct < 50, 'WARNING', 'CRITICAL') END AS issue_status,
       CASE WHEN column_name = 'region' THEN issue_status
            ELSE if(missing_pct < 50, 'MEDIUM', 'HIGH') END AS issue_severity
FROM (
    SELECT loaded_at, table_name, column_name, total, total - filled AS missing,
           100 * missing / total AS missing_pct,
           CASE WHEN missing = 0 THEN 'PASS' WHEN missing_pct < 10 THEN 'WARNING'
                ELSE 'FAIL' END AS status
    FROM ${critical_cells}
    WHERE column_name IN ('region', 'shipped_date', 'ship_region', 'ship_postal_code')
) JOIN ${severities} USING (status)
