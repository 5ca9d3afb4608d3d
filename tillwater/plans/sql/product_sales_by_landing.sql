-- Product sales over the rows that had landed before each of two dates.
WITH dates (landed_before) AS (VALUES (DATE '2025-06-01'), (DATE '2025-06-15')),
known_orders AS (
    SELECT * FROM bronze_orders JOIN dates ON timezone('UTC', landed_at) < landed_before
    QUALIFY row_number() OVER (
        PARTITION BY landed_before, order_id ORDER BY updated_at DESC, landed_at DESC) = 1
), known_items AS (
    SELECT * FROM bronze_order_items JOIN dates ON timezone('UTC', landed_at) < landed_before
    QUALIFY row_number() OVER (
        PARTITION BY landed_before, order_item_id ORDER BY updated_at DESC, landed_at DESC) = 1
), known_products AS (
    SELECT * FROM bronze_products JOIN dates ON timezone('UTC', landed_at) < landed_before
    QUALIFY row_number() OVER (
        PARTITION BY landed_before, product_id ORDER BY updated_at DESC, landed_at DESC) = 1
)
SELECT landed_before, product_id, name, sum(quantity)::BIGINT AS total_units_sold,
       sum(total_price)::DECIMAL(20, 2) AS total_revenue
FROM known_items
JOIN known_orders USING (landed_before, order_id)
JOIN known_products USING (landed_before, product_id)
WHERE order_status = 'DELIVERED'
GROUP BY ALL
