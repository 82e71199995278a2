WITH newest AS (
    FROM order_headers_delta WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, row_id DESC) = 1
)
SELECT order_id, o.customer_id, order_date,
       CASE WHEN version IS NULL THEN 'none' WHEN order_date < valid_from THEN 'earliest'
            ELSE 'valid' END AS match_kind,
       version, company_name, city, country
FROM newest o LEFT JOIN ${customer_versions} v ON v.customer_id = o.customer_id AND (
    order_date BETWEEN valid_from AND coalesce(valid_to, DATE 'infinity')
    OR version = 1 AND order_date < valid_from)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY match_kind DESC) = 1
