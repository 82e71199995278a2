FROM (
    SELECT loaded_at, column_name, count(d) AS total, max(d) AS newest, max(d) - min(d) AS span_days,
           (epoch_us(loaded_at) - epoch_us(newest)) / 3600000000 AS age_hours,
           CASE WHEN age_hours <= 24 THEN 'PASS' WHEN age_hours > 72 THEN 'FAIL'
                ELSE 'WARNING' END AS status
    FROM (
        SELECT loaded_at, unnest(['order_date', 'shipped_date']) AS column_name,
               unnest([order_date, shipped_date]) AS d
        FROM order_headers_delta
    )
    GROUP BY loaded_at, column_name
) JOIN ${severities} USING (status)
