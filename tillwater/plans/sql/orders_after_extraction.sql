SELECT * EXCLUDE (landed_at, newest)
FROM (
    SELECT *, false AS newest FROM bronze_orders
    UNION ALL SELECT * EXCLUDE (batch_label, new_cursor), true FROM @extracted_orders
)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY updated_at DESC, newest DESC, landed_at DESC
) = 1
