SELECT *, input['quantity']::INT * input['unit_price']::DECIMAL(24, 2) AS line_total,
       input['discount_amount']::DECIMAL(10, 2) AS discount
FROM @statements
WHERE verb = 'INSERT' AND table_name IN ('orders', 'order_items', 'payments', 'shipping')
