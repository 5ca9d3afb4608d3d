WITH owned (table_name, row_id, parent, cause_id) AS (
    SELECT 'orders', order_id, 'orders', order_id FROM src_orders
    UNION ALL SELECT 'order_items', order_item_id, 'orders', order_id FROM @silver_order_items
    UNION ALL SELECT 'products', product_id, 'products', product_id FROM @silver_products
    UNION ALL SELECT 'inventory', inventory_id, 'products', product_id FROM src_inventory
)
SELECT table_name, row_id, cause_id
FROM owned
SEMI JOIN @delete_outcomes d
    ON d.table_name = parent AND target_id = cause_id AND outcome = 'allowed'
