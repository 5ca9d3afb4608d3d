SELECT order_item_id, order_id, product_id, quantity, unit_price, total_price, reasons
FROM (
    SELECT *, concat_ws(
        ',',
        if(quantity <= 0, 'bad_quantity', NULL),
        if(unit_price < 0 OR total_price < 0, 'negative_price', NULL),
        if(total_price <> quantity * unit_price::DECIMAL(28, 2), 'wrong_total', NULL),
        if(order_id NOT IN (SELECT order_id FROM bronze_orders), 'unknown_order', NULL),
        if(product_id NOT IN (SELECT product_id FROM bronze_products), 'unknown_product', NULL)
    ) AS reasons
    FROM @silver_order_items
)
WHERE reasons <> ''
