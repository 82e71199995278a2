-- The final facts, with the customer version that each points at.
SELECT f.*, (
    SELECT max(version) FROM ${customer_versions} v
    WHERE v.customer_id = f.customer_id AND (v.loaded_at IS NULL OR v.loaded_at <= f.inserted_at)
) AS version
FROM ${fact_states} f WHERE overwritten_at IS NULL
