SELECT order_item_id, i.product_id, unit_price, list_price, price_updated_at,
       (list_price - unit_price)::DECIMAL(11, 2) AS unit_markdown
FROM @silver_order_items i
ASOF LEFT JOIN (
    SELECT product_id, updated_at AS price_updated_at, arg_max(price, landed_at) AS list_price
    FROM bronze_products
    GROUP BY ALL
) p ON p.product_id = i.product_id AND price_updated_at <= i.created_at
