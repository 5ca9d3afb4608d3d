WITH dates AS (SELECT make_date(2025, month, 1) AS as_of FROM range(2, 8) months (month)),
orders_then AS (
    SELECT * FROM bronze_orders JOIN dates ON timezone('UTC', updated_at) < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, order_id ORDER BY updated_at DESC, landed_at DESC) = 1
), items_then AS (
    SELECT * FROM bronze_order_items JOIN dates ON timezone('UTC', updated_at) < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, order_item_id ORDER BY updated_at DESC, landed_at DESC) = 1
), products_then AS (
    SELECT * FROM bronze_products JOIN dates ON timezone('UTC', updated_at) < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, product_id ORDER BY updated_at DESC, landed_at DESC) = 1
)
SELECT as_of, product_id, name, sum(quantity)::BIGINT AS total_units_sold,
       sum(total_price)::DECIMAL(20, 2) AS total_revenue
FROM items_then
JOIN orders_then USING (as_of, order_id)
JOIN products_then USING (as_of, product_id)
WHERE order_status = 'DELIVERED'
GROUP BY ALL
