WITH rules (table_name, column_name, low, high) AS (
    VALUES ('products', 'price', 0, NULL), ('products', 'cost_price', 0, NULL),
           ('inventory', 'quantity', 0, NULL), ('inventory', 'reserved_quantity', 0, NULL),
           ('orders', 'total_amount', 0, NULL), ('orders', 'discount_amount', 0, NULL),
           ('orders', 'tax_amount', 0, NULL), ('order_items', 'quantity', 1, NULL),
           ('order_items', 'unit_price', 0, NULL), ('order_items', 'total_price', 0, NULL),
           ('payments', 'amount', 0, NULL), ('reviews', 'rating', 1, 5)
)
SELECT table_name, column_name, count(c.table_name) AS rows_checked,
       count(*) FILTER (value::DOUBLE < low OR value::DOUBLE > high) AS violations,
       violations = 0 AS passed
FROM rules
LEFT JOIN @stored_cells c USING (table_name, column_name)
GROUP BY table_name, column_name
