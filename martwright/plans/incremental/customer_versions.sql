-- The updates that open a version, with its number and validity.
SELECT *, row_number() OVER w AS version,
       coalesce(loaded_at::DATE, DATE '2024-01-01') AS valid_from,
       (lead(loaded_at) OVER w)::DATE - 1 AS valid_to, valid_to IS NULL AS is_current
FROM (
    FROM ${customer_updates}
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY customer_id ORDER BY loaded_at NULLS FIRST)
)
WINDOW w AS (PARTITION BY customer_id ORDER BY loaded_at NULLS FIRST)
