WITH counts(entity, check_name, column_name, total, violations) AS (
    SELECT 'fact_sales', unnest(['referential', 'not_null', 'not_null']),
           unnest(['customer_key', 'customer_key', 'date_key']), count(*),
           unnest([0, count(*) - count(version), count(*) - count(order_date)])
    FROM ${merged_facts}
    UNION ALL
    SELECT 'dim_customer', unnest(['single_current_version', 'validity_dates']),
           unnest(['is_current', 'valid_to']), unnest([count(DISTINCT customer_id), count(*)]),
           unnest([0, count(*) FILTER (valid_from > valid_to)])
    FROM ${customer_versions}
)
FROM (SELECT *, if(violations > 0, 'FAIL', 'PASS') AS status FROM counts)
JOIN ${severities} USING (status)
