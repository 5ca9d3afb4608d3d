SELECT *
FROM bronze_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, landed_at DESC) = 1
