SELECT customer_id, version, valid_from, v.valid_to AS old_valid_to,
       if(valid_from > v.valid_to, valid_from + 1, v.valid_to) AS valid_to, is_current,
       coalesce(valid_from > v.valid_to, false) AS repaired
FROM ${customer_versions} v
