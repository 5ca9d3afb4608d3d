WITH rules AS (
    SELECT table_name, unnest(string_split(names, ' ')) AS column_name
    FROM (
        VALUES ('customers', 'customer_id first_name last_name email created_at updated_at'),
               ('products', 'product_id sku name category_id price is_active'),
               ('products', 'created_at updated_at'),
               ('orders', 'order_id customer_id order_status total_amount discount_amount'),
               ('orders', 'tax_amount shipping_address created_at updated_at'),
               ('order_items', 'order_item_id order_id product_id quantity unit_price total_price'),
               ('order_items', 'created_at updated_at'),
               ('payments', 'payment_id order_id payment_method payment_status amount'),
               ('payments', 'payment_date updated_at'),
               ('shipping', 'shipping_id order_id carrier shipping_status updated_at'),
               ('inventory', 'inventory_id product_id quantity reserved_quantity updated_at'),
               ('reviews', 'review_id product_id customer_id rating created_at updated_at'),
               ('categories', 'category_id name created_at updated_at')
    ) required (table_name, names)
)
SELECT table_name, column_name, count(c.table_name) AS rows_checked,
       rows_checked - count(value) AS violations, violations = 0 AS passed
FROM rules
LEFT JOIN @stored_cells c USING (table_name, column_name)
GROUP BY table_name, column_name
