SELECT customer_id, versions, current_versions, count(order_id) AS facts,
       coalesce(sum(amount), 0)::DOUBLE AS amount
FROM (
    SELECT customer_id, count(*) AS versions, count(*) FILTER (is_current) AS current_versions
    FROM ${customer_versions} GROUP BY customer_id
) LEFT JOIN (FROM ${merged_facts} WHERE version IS NOT NULL) USING (customer_id)
GROUP BY ALL
