SELECT l.row_id, l.order_id, product_id, h.row_id AS header_row_id, customer_id, order_date,
       CASE WHEN h.loaded_at = l.loaded_at THEN 'same_batch'
            WHEN h.loaded_at < l.loaded_at THEN 'header_earlier'
            WHEN h.loaded_at > l.loaded_at THEN 'header_later' ELSE 'unmatched' END AS timing
FROM order_details_delta l LEFT JOIN order_headers_delta h ON h.order_id = l.order_id
    AND h.loaded_at BETWEEN l.loaded_at - INTERVAL 240 HOUR AND l.loaded_at + INTERVAL 240 HOUR
QUALIFY row_number() OVER (
    PARTITION BY l.row_id
    ORDER BY abs(epoch_us(h.loaded_at) - epoch_us(l.loaded_at)), h.loaded_at, h.row_id DESC) = 1
