WITH landed AS (
    SELECT *, landed_at::DATE = DATE '2025-06-15' AS bad
    FROM (
        SELECT 'customers' AS table_name, customer_id AS row_id, * FROM bronze_customers
        UNION ALL BY NAME
        SELECT 'products' AS table_name, product_id AS row_id, * FROM bronze_products
        UNION ALL BY NAME
        SELECT 'orders' AS table_name, order_id AS row_id, * FROM bronze_orders
        UNION ALL BY NAME
        SELECT 'order_items' AS table_name, order_item_id AS row_id, * FROM bronze_order_items
    )
), earlier AS (
    SELECT * FROM landed
    QUALIFY row_number() OVER (
        PARTITION BY table_name, row_id ORDER BY updated_at DESC, landed_at DESC
    ) = 1
), restored AS (
    SELECT * FROM landed WHERE NOT bad
    QUALIFY row_number() OVER (
        PARTITION BY table_name, row_id ORDER BY updated_at DESC, landed_at DESC
    ) = 1
), rewound AS (
    SELECT table_name, least(watermark_value, min(updated_at)) AS new_cursor
    FROM landed
    JOIN etl_watermarks USING (table_name)
    WHERE bad
    GROUP BY table_name, watermark_value
), sales AS (
    SELECT p.product_id, p.name, sum(i.quantity)::BIGINT AS units,
           sum(i.total_price)::DECIMAL(20, 2) AS revenue
    FROM restored i
    JOIN restored o ON o.table_name = 'orders' AND o.order_id = i.order_id
    JOIN restored p ON p.table_name = 'products' AND p.product_id = i.product_id
    WHERE i.table_name = 'order_items' AND o.order_status = 'DELIVERED'
    GROUP BY p.product_id, p.name
)
SELECT table_name, row_id, if(r.landed_at IS NULL, 'removed', 'changed') AS change_type,
       r.updated_at, r.landed_at, NULL::BIGINT AS total_units_sold,
       NULL::DECIMAL(20, 2) AS total_revenue, new_cursor
FROM earlier
LEFT JOIN restored r USING (table_name, row_id)
LEFT JOIN rewound USING (table_name)
WHERE earlier.bad
UNION ALL
SELECT 'product_performance', product_id,
       CASE WHEN o.name IS NULL THEN 'added' WHEN n.name IS NULL THEN 'removed' ELSE 'changed' END,
       NULL, NULL, units, revenue, NULL
FROM @product_sales o
FULL JOIN sales n USING (product_id)
WHERE o.name IS DISTINCT FROM n.name OR o.total_units_sold <> units OR o.total_revenue <> revenue
