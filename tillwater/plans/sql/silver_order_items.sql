SELECT *
FROM bronze_order_items
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC, landed_at DESC) = 1
