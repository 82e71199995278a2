WITH resolved AS (
    SELECT count(*) AS total, count(COLUMNS('^(customer|product|employee|date|geography|shipper)_key'))
    FROM ${keyed_sales}
), counts AS (
    SELECT check_name, total, total - n AS violations
    FROM (UNPIVOT resolved ON COLUMNS(* EXCLUDE total) INTO NAME check_name VALUE n)
    UNION ALL
    SELECT 'row_count', count(*), count(*) - (SELECT total FROM resolved) FROM order_details
)
SELECT *, if(violations > 0, 'WARNING', 'PASS') AS status,
       if(max(violations) OVER () > 0, 'WARNING', 'PASS') AS overall_status
FROM counts
