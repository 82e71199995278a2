SELECT row_id, loaded_at, order_id, product_id, outcome AS reason
FROM ${judged_lines} WHERE outcome NOT IN ('update', 'insert')
