SELECT order_id, order_status, total_amount, updated_at, updated_at < position AS in_overlap,
       EXISTS (FROM bronze_orders b WHERE b.order_id = s.order_id AND b.updated_at = s.updated_at)
           AS already_landed,
       greatest(position, max(updated_at) OVER ()) AS new_cursor
FROM src_orders s
JOIN @cursors ON table_name = 'orders' AND updated_at >= position - INTERVAL 60 SECOND
