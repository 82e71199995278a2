WITH versions AS ${customer_versions}
FROM (
    SELECT n.customer_id, n.version,
           unnest(['address', 'city', 'contact_name', 'contact_title', 'country', 'postal_code',
                   'region']) AS column_name,
           unnest(o.stored) AS old_value, unnest(n.stored) AS new_value, n.loaded_at
    FROM versions n JOIN versions o ON o.customer_id = n.customer_id AND o.version = n.version - 1
)
WHERE coalesce(old_value, '') <> coalesce(new_value, '')
