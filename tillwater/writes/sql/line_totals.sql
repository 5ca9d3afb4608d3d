SELECT write_id, txn_id, input['quantity']::INT AS quantity,
       input['unit_price']::DECIMAL(10, 2) AS unit_price,
       try_cast(line_total AS DECIMAL(10, 2)) AS total_price
FROM @checkout_statements
WHERE valid AND table_name = 'order_items'
