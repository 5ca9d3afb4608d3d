WITH remaining AS (
    SELECT product_id, sum(quantity)::BIGINT AS units, sum(total_price)::DECIMAL(20, 2) AS revenue
    FROM @delivered_items
    SEMI JOIN src_order_keys USING (order_id)
    GROUP BY product_id
)
SELECT 'product_performance' AS table_name, product_id AS row_id,
       CASE WHEN units IS NULL THEN 'removed'
            WHEN units = total_units_sold AND revenue = total_revenue THEN 'kept'
            ELSE 'changed' END AS outcome,
       units AS total_units_sold, revenue AS total_revenue
FROM @product_sales
LEFT JOIN remaining USING (product_id)
UNION ALL
SELECT 'orders', order_id, 'removed', NULL, NULL
FROM @silver_orders ANTI JOIN src_order_keys USING (order_id)
UNION ALL
SELECT 'order_items', order_item_id, 'removed', NULL, NULL
FROM @silver_order_items ANTI JOIN src_order_keys USING (order_id)
