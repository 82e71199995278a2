-- The delta tables are shadowed by their admitted rows.
WITH decisions AS (
    SELECT loaded_at, count(*) FILTER (unit_price < 0 OR quantity < 0) AS negative_lines,
           negative_lines = 0 AS applied
    FROM (
        FROM main.order_details_delta
        UNION ALL BY NAME SELECT loaded_at FROM main.order_headers_delta
        UNION ALL BY NAME SELECT loaded_at FROM main.customers_delta
    )
    GROUP BY loaded_at
), admitted AS (SELECT loaded_at FROM decisions WHERE applied),
customers_delta AS (FROM main.customers_delta SEMI JOIN admitted USING (loaded_at)),
order_headers_delta AS (FROM main.order_headers_delta SEMI JOIN admitted USING (loaded_at)),
order_details_delta AS (FROM main.order_details_delta SEMI JOIN admitted USING (loaded_at)),
all_versions AS ${customer_versions}, states AS ${fact_states}
FROM decisions b, LATERAL (
    SELECT count(*) AS customer_rows FROM all_versions
    WHERE loaded_at IS NULL OR loaded_at <= b.loaded_at
), LATERAL (
    SELECT count(*) AS fact_rows, coalesce(sum(amount), 0)::DOUBLE AS total_amount FROM states
    WHERE coalesce(set_at <= b.loaded_at, true) AND coalesce(overwritten_at > b.loaded_at, true)
)
