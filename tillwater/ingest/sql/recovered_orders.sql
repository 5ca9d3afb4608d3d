SELECT order_id,
       if(order_id IN (SELECT order_id FROM bronze_orders), 'missed_update', 'never_landed')
           AS kind,
       order_status, total_amount, updated_at,
       (SELECT count(DISTINCT order_item_id) FROM bronze_order_items i
        WHERE i.order_id = o.order_id) AS items_in_bronze
FROM @late_orders o
