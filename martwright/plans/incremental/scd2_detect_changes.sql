WITH updates AS ${customer_updates}
SELECT n.customer_id, n.row_id,
       CASE WHEN o.customer_id IS NULL THEN 'new' WHEN o.tracked = n.tracked THEN 'unchanged'
            ELSE 'changed' END AS action,
       list_filter(
           ['address', 'city', 'contact_name', 'contact_title', 'country', 'postal_code', 'region'],
           lambda name, i: o.tracked[i] <> n.tracked[i]) AS changed_columns
FROM updates n LEFT JOIN updates o ON o.customer_id = n.customer_id AND o.loaded_at IS NULL
WHERE n.loaded_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY n.customer_id ORDER BY n.loaded_at DESC) = 1
