WITH all_versions AS ${customer_versions}, all_lines AS ${judged_lines}, states AS ${fact_states}
SELECT b.loaded_at, v.customers_modified, v.customers_new, l.*, v.customer_rows, s.*
FROM ${check_delta_available} b, LATERAL (
    SELECT count(*) FILTER (loaded_at = b.loaded_at AND version > 1) AS customers_modified,
           count(*) FILTER (loaded_at = b.loaded_at AND version = 1) AS customers_new,
           count(*) AS customer_rows
    FROM all_versions WHERE loaded_at IS NULL OR loaded_at <= b.loaded_at
) v, LATERAL (
    SELECT count(*) FILTER (outcome = 'update') AS facts_updated,
           count(*) FILTER (outcome = 'insert') AS facts_inserted,
           count(*) FILTER (outcome NOT IN ('update', 'insert')) AS lines_skipped
    FROM all_lines WHERE loaded_at = b.loaded_at
) l, LATERAL (
    SELECT count(*) AS fact_rows, coalesce(sum(amount), 0)::DOUBLE AS total_amount FROM states
    WHERE coalesce(set_at <= b.loaded_at, true) AND coalesce(overwritten_at > b.loaded_at, true)
) s
