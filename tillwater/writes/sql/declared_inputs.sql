-- What each kind of statement takes. For text, the upper bound is its length.
SELECT *
FROM (
    VALUES ('customers', 'INSERT', 'first_name', 'text', true, NULL, NULL, 100),
           ('customers', 'INSERT', 'last_name', 'text', true, NULL, NULL, 100),
           ('customers', 'INSERT', 'email', 'text', true, NULL, NULL, 150),
           ('customers', 'INSERT', 'phone', 'text', false, NULL, NULL, 30),
           ('customers', 'INSERT', 'city', 'text', false, NULL, NULL, 100),
           ('customers', 'INSERT', 'state', 'text', false, NULL, NULL, 100),
           ('customers', 'INSERT', 'country', 'text', false, NULL, NULL, 100),
           ('customers', 'INSERT', 'postal_code', 'text', false, NULL, NULL, 20),
           ('products', 'INSERT', 'category_id', 'id', true, NULL, NULL, NULL),
           ('products', 'INSERT', 'supplier_id', 'id', false, NULL, NULL, NULL),
           ('products', 'INSERT', 'sku', 'text', true, NULL, NULL, 50),
           ('products', 'INSERT', 'name', 'text', true, NULL, NULL, 255),
           ('products', 'INSERT', 'description', 'text', false, NULL, NULL, NULL),
           ('products', 'INSERT', 'price', 'money', true, NULL, 0, NULL),
           ('products', 'INSERT', 'cost_price', 'money', false, NULL, 0, NULL),
           ('products', 'INSERT', 'is_active', 'boolean', true, 'true', NULL, NULL),
           ('reviews', 'INSERT', 'product_id', 'id', true, NULL, NULL, NULL),
           ('reviews', 'INSERT', 'customer_id', 'id', true, NULL, NULL, NULL),
           ('reviews', 'INSERT', 'rating', 'smallint', true, NULL, 1, 5),
           ('reviews', 'INSERT', 'review_text', 'text', false, NULL, NULL, NULL),
           ('inventory', 'UPSERT', 'product_id', 'id', true, NULL, NULL, NULL),
           ('inventory', 'UPSERT', 'quantity', 'int', true, '0', 0, NULL),
           ('inventory', 'UPSERT', 'reserved_quantity', 'int', true, '0', 0, NULL),
           ('inventory', 'UPSERT', 'reorder_level', 'int', false, '10', NULL, NULL),
           ('orders', 'INSERT', 'customer_id', 'id', true, NULL, NULL, NULL),
           ('orders', 'INSERT', 'order_status', 'text', true, 'PENDING', NULL, 30),
           ('orders', 'INSERT', 'discount_amount', 'money', true, '0.00', 0, NULL),
           ('orders', 'INSERT', 'shipping_address', 'text', true, NULL, NULL, NULL),
           ('order_items', 'INSERT', 'product_id', 'id', true, NULL, NULL, NULL),
           ('order_items', 'INSERT', 'quantity', 'int', true, NULL, 1, NULL),
           ('order_items', 'INSERT', 'unit_price', 'money', true, NULL, 0, NULL),
           ('payments', 'INSERT', 'payment_method', 'text', true, NULL, NULL, 50),
           ('payments', 'INSERT', 'payment_status', 'text', true, NULL, NULL, 30),
           ('payments', 'INSERT', 'transaction_reference', 'text', false, NULL, NULL, 100),
           ('shipping', 'INSERT', 'carrier', 'text', true, NULL, NULL, 50),
           ('shipping', 'INSERT', 'tracking_number', 'text', false, NULL, NULL, 100),
           ('shipping', 'INSERT', 'shipping_status', 'text', true, NULL, NULL, 30),
           ('shipping', 'INSERT', 'shipped_at', 'time', false, NULL, NULL, NULL),
           ('shipping', 'INSERT', 'transit_days', 'int', false, NULL, NULL, NULL),
           ('orders', 'UPDATE', 'order_id', 'id', true, NULL, NULL, NULL),
           ('orders', 'UPDATE', 'order_status', 'text', true, NULL, NULL, 30),
           ('orders', 'DELETE', 'order_id', 'id', true, NULL, NULL, NULL),
           ('products', 'DELETE', 'product_id', 'id', true, NULL, NULL, NULL),
           ('customers', 'DELETE', 'customer_id', 'id', true, NULL, NULL, NULL),
           ('categories', 'DELETE', 'category_id', 'id', true, NULL, NULL, NULL)
) inputs (table_name, verb, column_name, type, required, fallback, low, high)
